-- City totals before and after sales without a name on arrival move to their city's latest name.
WITH lc AS (
  SELECT city_id, arrival_ts, arg_max({'n': city_name}, arrival_seq).n AS city_name
  FROM location_changes GROUP BY city_id, arrival_ts
), latest AS (
  SELECT city_id, arg_max({'n': city_name}, arrival_ts).n AS latest_name FROM lc GROUP BY city_id
), s AS (
  SELECT * FROM sale_arrivals WHERE seller_id IS NOT NULL AND isfinite(sale_amount)
), e AS (
  SELECT s.city_id, epoch_us(s.arrival_ts) // 30000000 AS w, CAST(printf('%.15g', sale_amount) AS DECIMAL(38,18)) AS amount, lc.city_name AS known
  FROM s ASOF LEFT JOIN lc ON s.city_id = lc.city_id AND s.arrival_ts >= lc.arrival_ts
), n AS (
  SELECT e.*, coalesce(known, 'Pending...') AS old_name, coalesce(known, latest_name, 'Pending...') AS new_name,
         known IS NULL AND latest_name IS NOT NULL AS moved
  FROM e LEFT JOIN latest USING (city_id)
), b AS (
  SELECT city_name, sum(t) AS total FROM (SELECT old_name AS city_name, w, round(sum(amount), 2) AS t FROM n GROUP BY ALL) GROUP BY city_name
), a AS (
  SELECT city_name, sum(t) AS total, sum(m) AS moved
  FROM (SELECT new_name AS city_name, w, round(sum(amount), 2) AS t, count(*) FILTER (moved) AS m FROM n GROUP BY ALL) GROUP BY city_name
)
SELECT coalesce(b.city_name, a.city_name) AS city_name, CAST(coalesce(b.total, 0) AS DECIMAL(15,2)) AS total_before,
       CAST(coalesce(a.total, 0) AS DECIMAL(15,2)) AS total_after, CAST(coalesce(a.moved, 0) AS BIGINT) AS n_moved
FROM b FULL JOIN a ON a.city_name = b.city_name
