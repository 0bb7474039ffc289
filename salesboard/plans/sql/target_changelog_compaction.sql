-- Target changelog rows that change the seller's value (null = null, NaN = NaN, 0.0 = -0.0).
WITH o AS (
  SELECT *, lag({'v': monthly_target}) OVER (PARTITION BY seller_id ORDER BY arrival_ts, arrival_seq) AS prev
  FROM target_changes
)
SELECT arrival_seq, arrival_ts, seller_id, monthly_target FROM o
WHERE prev IS NULL OR prev.v IS DISTINCT FROM monthly_target
