-- Stored city totals plus every window's rounded city sum; new names inserted, stored nulls kept.
WITH lc AS (
  SELECT city_id, arrival_ts, arg_max({'n': city_name}, arrival_seq).n AS city_name
  FROM location_changes GROUP BY city_id, arrival_ts
), s AS (
  SELECT * FROM sale_arrivals WHERE seller_id IS NOT NULL AND isfinite(sale_amount)
), e AS (
  SELECT s.*, coalesce(lc.city_name, 'Pending...') AS city_name
  FROM s ASOF LEFT JOIN lc ON s.city_id = lc.city_id AND s.arrival_ts >= lc.arrival_ts
), w AS (SELECT make_timestamp(epoch_us(arrival_ts) - (epoch_us(arrival_ts) % 30000000)) AS window_start, city_name, CAST(round(sum(CAST(printf('%.15g', sale_amount) AS DECIMAL(38,18))), 2) AS DECIMAL(15,2)) AS window_total FROM e GROUP BY 1, 2),
d AS (SELECT city_name, sum(window_total) AS delta FROM w GROUP BY 1)
SELECT coalesce(t.city_name, d.city_name) AS city_name,
       CAST(CASE WHEN t.city_name IS NOT NULL AND t.total_amount IS NULL THEN NULL
                 ELSE coalesce(t.total_amount, 0) + coalesce(d.delta, 0) END AS DECIMAL(15,2)) AS total_amount
FROM city_totals t FULL OUTER JOIN d ON t.city_name = d.city_name
