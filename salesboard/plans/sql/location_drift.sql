-- City table against the latest changelog state.
WITH l AS (SELECT city_id, arg_max({'n': city_name}, (arrival_ts, arrival_seq)).n AS city_name FROM location_changes GROUP BY city_id),
e AS (SELECT CAST(city_id AS VARCHAR) AS city_id, city_name FROM locations)
SELECT coalesce(e.city_id, l.city_id) AS city_id, e.city_name AS erp_name, l.city_name AS stream_name,
       CASE WHEN l.city_id IS NULL THEN 'only_in_erp' WHEN e.city_id IS NULL THEN 'only_in_stream'
            WHEN e.city_name IS NOT DISTINCT FROM l.city_name THEN 'same' ELSE 'differs' END AS status
FROM e FULL OUTER JOIN l ON e.city_id = l.city_id
