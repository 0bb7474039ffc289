-- Target known when each valid sale arrived and the sale's performance against it.
WITH tc AS (
  SELECT seller_id, arrival_ts, arg_max({'t': monthly_target}, arrival_seq).t AS monthly_target
  FROM target_changes GROUP BY seller_id, arrival_ts
), s AS (
  SELECT * FROM sale_arrivals WHERE seller_id IS NOT NULL AND isfinite(sale_amount)
), j AS (
  SELECT s.arrival_seq, s.seller_id, s.sale_amount,
         CASE WHEN tc.monthly_target > 0 AND NOT isnan(tc.monthly_target) THEN tc.monthly_target ELSE 0.0 END AS target_amount
  FROM s ASOF LEFT JOIN tc ON s.seller_id = tc.seller_id AND s.arrival_ts >= tc.arrival_ts
)
SELECT arrival_seq, seller_id, target_amount,
       CASE WHEN target_amount > 0 THEN (sale_amount / target_amount) * 100 ELSE 0.0 END AS performance
FROM j
