-- Both boards after adding all landed sales into the stored totals.
WITH lc AS (
  SELECT city_id, arrival_ts, arg_max({'n': city_name}, arrival_seq).n AS city_name
  FROM location_changes GROUP BY city_id, arrival_ts
), s AS (
  SELECT * FROM sale_arrivals WHERE seller_id IS NOT NULL AND isfinite(sale_amount)
), e AS (
  SELECT s.*, coalesce(lc.city_name, 'Pending...') AS city_name
  FROM s ASOF LEFT JOIN lc ON s.city_id = lc.city_id AND s.arrival_ts >= lc.arrival_ts
), w AS (SELECT make_timestamp(epoch_us(arrival_ts) - (epoch_us(arrival_ts) % 30000000)) AS window_start, city_name, CAST(round(sum(CAST(printf('%.15g', sale_amount) AS DECIMAL(38,18))), 2) AS DECIMAL(15,2)) AS window_total FROM e GROUP BY 1, 2),
d AS (SELECT city_name, sum(window_total) AS delta FROM w GROUP BY 1),
tc AS (
  SELECT seller_id, arrival_ts, arg_max({'t': monthly_target}, arrival_seq).t AS monthly_target
  FROM target_changes GROUP BY seller_id, arrival_ts
), p AS (
  SELECT s.arrival_ts, s.arrival_seq, s.seller_id, s.sale_amount,
         CASE WHEN tc.monthly_target > 0 AND NOT isnan(tc.monthly_target)
              THEN (s.sale_amount / tc.monthly_target) * 100 ELSE 0.0 END AS performance
  FROM s ASOF LEFT JOIN tc ON s.seller_id = tc.seller_id AND s.arrival_ts >= tc.arrival_ts
), sw AS (
  SELECT make_timestamp(epoch_us(arrival_ts) - (epoch_us(arrival_ts) % 30000000)) AS window_start, seller_id, CAST(round(sum(CAST(printf('%.15g', sale_amount) AS DECIMAL(38,18))), 2) AS DECIMAL(15,2)) AS window_total, list_reduce(list(performance ORDER BY arrival_ts, arrival_seq), lambda acc, x: (acc + x) / 2) AS fold FROM p GROUP BY 1, 2
), sd AS (
  SELECT seller_id, sum(window_total) AS delta, arg_max(fold, window_start) AS x FROM sw GROUP BY 1
)
SELECT 'city' AS board, coalesce(t.city_name, d.city_name) AS board_key,
       CAST(CASE WHEN t.city_name IS NOT NULL AND t.total_amount IS NULL THEN NULL
                 ELSE coalesce(t.total_amount, 0) + coalesce(d.delta, 0) END AS DECIMAL(15,2)) AS total_amount,
       CAST(NULL AS DECIMAL(5,2)) AS avg_performance
FROM city_totals t FULL OUTER JOIN d ON t.city_name = d.city_name
UNION ALL
SELECT 'seller', coalesce(t.seller_id, sd.seller_id),
       CAST(CASE WHEN t.seller_id IS NOT NULL AND t.total_amount IS NULL THEN NULL
                 ELSE coalesce(t.total_amount, 0) + coalesce(sd.delta, 0) END AS DECIMAL(15,2)),
       CASE WHEN sd.seller_id IS NOT NULL THEN TRY_CAST(round(CAST(printf('%.15g', x) AS DECIMAL(38,18)), 2) AS DECIMAL(5,2)) ELSE CAST(t.avg_performance AS DECIMAL(5,2)) END
FROM seller_totals t FULL OUTER JOIN sd ON t.seller_id = sd.seller_id
