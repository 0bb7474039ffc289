-- City name known when each sale arrived: latest change with arrival_ts <= the sale's, ties by arrival_seq.
WITH lc AS (
  SELECT city_id, arrival_ts, arg_max({'n': city_name}, arrival_seq).n AS city_name
  FROM location_changes GROUP BY city_id, arrival_ts
)
SELECT s.arrival_seq, coalesce(lc.city_name, 'Pending...') AS city_name
FROM sale_arrivals s ASOF LEFT JOIN lc ON s.city_id = lc.city_id AND s.arrival_ts >= lc.arrival_ts
