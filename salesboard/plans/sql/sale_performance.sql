-- Each valid sale against its seller's current (latest) target.
WITH latest AS (
  SELECT seller_id, arg_max({'t': monthly_target}, (arrival_ts, arrival_seq)).t AS monthly_target
  FROM target_changes GROUP BY seller_id
), j AS (
  SELECT s.arrival_seq, s.seller_id, s.sale_amount,
         CASE WHEN l.monthly_target > 0 AND NOT isnan(l.monthly_target) THEN l.monthly_target ELSE 0.0 END AS target_amount
  FROM sale_arrivals s LEFT JOIN latest l ON s.seller_id = l.seller_id
  WHERE s.seller_id IS NOT NULL AND isfinite(s.sale_amount)
)
SELECT arrival_seq, seller_id, target_amount,
       CASE WHEN target_amount > 0 THEN (sale_amount / target_amount) * 100 ELSE 0.0 END AS performance
FROM j
