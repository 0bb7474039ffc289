-- Stored seller totals plus window sums; performance from the latest window's fold, else stored.
WITH tc AS (
  SELECT seller_id, arrival_ts, arg_max({'t': monthly_target}, arrival_seq).t AS monthly_target
  FROM target_changes GROUP BY seller_id, arrival_ts
), s AS (
  SELECT * FROM sale_arrivals WHERE seller_id IS NOT NULL AND isfinite(sale_amount)
), p AS (
  SELECT s.arrival_ts, s.arrival_seq, s.seller_id, s.sale_amount,
         CASE WHEN tc.monthly_target > 0 AND NOT isnan(tc.monthly_target)
              THEN (s.sale_amount / tc.monthly_target) * 100 ELSE 0.0 END AS performance
  FROM s ASOF LEFT JOIN tc ON s.seller_id = tc.seller_id AND s.arrival_ts >= tc.arrival_ts
), w AS (
  SELECT make_timestamp(epoch_us(arrival_ts) - (epoch_us(arrival_ts) % 30000000)) AS window_start, seller_id, CAST(round(sum(CAST(printf('%.15g', sale_amount) AS DECIMAL(38,18))), 2) AS DECIMAL(15,2)) AS window_total, list_reduce(list(performance ORDER BY arrival_ts, arrival_seq), lambda acc, x: (acc + x) / 2) AS fold FROM p GROUP BY 1, 2
), d AS (
  SELECT seller_id, sum(window_total) AS delta, arg_max(fold, window_start) AS x FROM w GROUP BY 1
)
SELECT coalesce(t.seller_id, d.seller_id) AS seller_id,
       CAST(CASE WHEN t.seller_id IS NOT NULL AND t.total_amount IS NULL THEN NULL
                 ELSE coalesce(t.total_amount, 0) + coalesce(d.delta, 0) END AS DECIMAL(15,2)) AS total_amount,
       CASE WHEN d.seller_id IS NOT NULL THEN TRY_CAST(round(CAST(printf('%.15g', x) AS DECIMAL(38,18)), 2) AS DECIMAL(5,2)) ELSE CAST(t.avg_performance AS DECIMAL(5,2)) END AS avg_performance
FROM seller_totals t FULL OUTER JOIN d ON t.seller_id = d.seller_id
