-- Per home city of the sellers: their sales there and elsewhere.
WITH h AS (
  SELECT CAST(seller_id AS VARCHAR) AS seller_id, min(city_id) AS home FROM seller_roster GROUP BY 1 HAVING count(DISTINCT city_id) = 1
), s AS (
  SELECT s.seller_id, city_id, CAST(printf('%.15g', sale_amount) AS DECIMAL(38,18)) AS amount, home
  FROM sale_arrivals s LEFT JOIN h ON s.seller_id = h.seller_id
  WHERE s.seller_id IS NOT NULL AND isfinite(sale_amount)
), g AS (
  SELECT home, count(DISTINCT seller_id) AS n_sellers, sum(amount) FILTER (city_id = CAST(home AS VARCHAR)) AS here,
         sum(amount) FILTER (city_id IS DISTINCT FROM CAST(home AS VARCHAR) OR home IS NULL) AS away
  FROM s GROUP BY home
)
SELECT home AS home_city_id, l.city_name, n_sellers, CAST(round(coalesce(here, 0), 2) AS DECIMAL(15,2)) AS home_amount,
       CAST(round(coalesce(away, 0), 2) AS DECIMAL(15,2)) AS away_amount
FROM g LEFT JOIN locations l ON l.city_id = g.home
