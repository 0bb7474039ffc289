-- Validity intervals of the compacted target changelog.
WITH o AS (
  SELECT *, lag({'v': monthly_target}) OVER (PARTITION BY seller_id ORDER BY arrival_ts, arrival_seq) AS prev
  FROM target_changes
), k AS (
  SELECT * FROM o WHERE prev IS NULL OR prev.v IS DISTINCT FROM monthly_target
)
SELECT seller_id, arrival_seq, monthly_target, arrival_ts AS valid_from,
       lead(arrival_ts) OVER (PARTITION BY seller_id ORDER BY arrival_ts, arrival_seq) AS valid_to,
       coalesce(monthly_target > 0 AND NOT isnan(monthly_target), false) AS usable
FROM k
