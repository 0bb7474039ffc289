-- Reduced record of every city and seller 30 s window group.
WITH lc AS (
  SELECT city_id, arrival_ts, arg_max({'n': city_name}, arrival_seq).n AS city_name
  FROM location_changes GROUP BY city_id, arrival_ts
), s AS (
  SELECT * FROM sale_arrivals WHERE seller_id IS NOT NULL AND isfinite(sale_amount)
), e AS (
  SELECT s.*, coalesce(lc.city_name, 'Pending...') AS city_name
  FROM s ASOF LEFT JOIN lc ON s.city_id = lc.city_id AND s.arrival_ts >= lc.arrival_ts
), w AS (SELECT *, make_timestamp(epoch_us(arrival_ts) - (epoch_us(arrival_ts) % 30000000)) AS window_start FROM e)
SELECT 'city' AS board, window_start, city_name AS group_key, count(*) AS n_sales,
       CASE WHEN count(*) > 1 THEN 'AGGREGATED' ELSE max(sale_id) END AS sale_id,
       CASE WHEN count(*) > 1 THEN 'MULTIPLE' ELSE max(seller_id) END AS other_key
FROM w GROUP BY window_start, city_name
UNION ALL
SELECT 'seller', window_start, seller_id, count(*),
       CASE WHEN count(*) > 1 THEN 'AGGREGATED' ELSE max(sale_id) END,
       CASE WHEN count(*) > 1 THEN 'MULTIPLE' ELSE max(city_name) END
FROM w GROUP BY window_start, seller_id
