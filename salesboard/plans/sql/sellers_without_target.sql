-- Sellers with sales that arrived with no usable target.
WITH tc AS (
  SELECT seller_id, arrival_ts, arg_max({'t': monthly_target}, arrival_seq).t AS monthly_target
  FROM target_changes GROUP BY seller_id, arrival_ts
), s AS (SELECT * FROM sale_arrivals WHERE seller_id IS NOT NULL AND isfinite(sale_amount)),
j AS (
  SELECT s.seller_id, tc.arrival_ts AS applied_ts, tc.monthly_target
  FROM s ASOF LEFT JOIN tc ON s.seller_id = tc.seller_id AND s.arrival_ts >= tc.arrival_ts
), g AS (
  SELECT seller_id, count(*) AS n_sales,
         count(*) FILTER (WHERE applied_ts IS NULL) AS n_no_target,
         count(*) FILTER (WHERE applied_ts IS NOT NULL AND NOT coalesce(monthly_target > 0 AND NOT isnan(monthly_target), false)) AS n_bad_target
  FROM j GROUP BY seller_id
)
SELECT * FROM g WHERE n_no_target + n_bad_target > 0
