-- City ids whose non-null name changed.
WITH n AS (
  SELECT *, lag(city_name) OVER (PARTITION BY city_id ORDER BY arrival_ts, arrival_seq) AS prev
  FROM location_changes WHERE city_name IS NOT NULL
)
SELECT city_id, count(DISTINCT city_name) AS n_names,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> city_name) AS n_changes,
       arg_min(city_name, (arrival_ts, arrival_seq)) AS first_name,
       arg_max(city_name, (arrival_ts, arrival_seq)) AS last_name
FROM n GROUP BY city_id HAVING count(DISTINCT city_name) >= 2
