-- Valid sales left with the pending city name, by cause.
WITH lc AS (
  SELECT city_id, arrival_ts, arg_max({'n': city_name}, arrival_seq).n AS city_name
  FROM location_changes GROUP BY city_id, arrival_ts
), known AS (SELECT DISTINCT city_id FROM location_changes),
s AS (SELECT * FROM sale_arrivals WHERE seller_id IS NOT NULL AND isfinite(sale_amount)),
j AS (
  SELECT s.*, lc.arrival_ts AS applied_ts, lc.city_name
  FROM s ASOF LEFT JOIN lc ON s.city_id = lc.city_id AND s.arrival_ts >= lc.arrival_ts
), c AS (
  SELECT j.*, CASE WHEN j.city_id IS NULL THEN 'null_city'
                   WHEN j.city_id NOT IN (SELECT city_id FROM known) THEN 'unknown_city'
                   WHEN applied_ts IS NULL THEN 'before_location'
                   WHEN city_name IS NULL THEN 'null_name' END AS cause
  FROM j
)
SELECT cause, count(*) AS n_sales,
       CAST(round(sum(CAST(printf('%.15g', sale_amount) AS DECIMAL(38,18))), 2) AS DECIMAL(15,2)) AS amount_total
FROM c WHERE cause IS NOT NULL GROUP BY cause
