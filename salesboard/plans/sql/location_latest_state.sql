-- Last city name received per city id.
WITH l AS (SELECT city_id, arg_max({'n': city_name, 't': arrival_ts}, (arrival_ts, arrival_seq)) AS s FROM location_changes GROUP BY city_id)
SELECT city_id, s.n AS city_name, s.t AS arrival_ts FROM l
