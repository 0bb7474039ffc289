-- Names that several city ids carry in the latest state.
WITH l AS (SELECT city_id, arg_max({'n': city_name}, (arrival_ts, arrival_seq)).n AS city_name FROM location_changes GROUP BY city_id)
SELECT city_name, count(*) AS n_ids, list_sort(list(city_id COLLATE "C")) AS city_ids
FROM l WHERE city_name IS NOT NULL GROUP BY city_name HAVING count(*) >= 2
