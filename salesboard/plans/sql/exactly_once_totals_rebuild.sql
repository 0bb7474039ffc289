-- Totals per board and key with and without the later deliveries of each sale.
WITH lc AS (
  SELECT city_id, arrival_ts, arg_max({'n': city_name}, arrival_seq).n AS city_name
  FROM location_changes GROUP BY city_id, arrival_ts
), s AS (
  SELECT *, sale_id IS NOT NULL AND row_number() OVER (PARTITION BY sale_id, seller_id, city_id, sale_amount ORDER BY arrival_ts, arrival_seq) > 1 AS is_copy,
         CAST(printf('%.15g', sale_amount) AS DECIMAL(38,18)) AS amount,
         epoch_us(arrival_ts) // 30000000 AS w
  FROM sale_arrivals WHERE seller_id IS NOT NULL AND isfinite(sale_amount)
), e AS (
  SELECT s.*, coalesce(lc.city_name, 'Pending...') AS city_name
  FROM s ASOF LEFT JOIN lc ON s.city_id = lc.city_id AND s.arrival_ts >= lc.arrival_ts
), b AS (
  SELECT 'city' AS board, city_name AS board_key, w, amount, is_copy FROM e
  UNION ALL SELECT 'seller', seller_id, w, amount, is_copy FROM s
), r AS (
  SELECT board, board_key, w, round(sum(amount), 2) AS counted, round(sum(amount) FILTER (NOT is_copy), 2) AS once, count(*) FILTER (is_copy) AS copies
  FROM b GROUP BY ALL
)
SELECT board, board_key, CAST(sum(counted) AS DECIMAL(15,2)) AS counted_total, CAST(coalesce(sum(once), 0) AS DECIMAL(15,2)) AS total_amount,
       CAST(sum(copies) AS BIGINT) AS n_copies
FROM r GROUP BY ALL
