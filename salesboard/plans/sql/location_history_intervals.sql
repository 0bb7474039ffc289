-- Validity interval of every city changelog row.
SELECT city_id, arrival_seq, city_name, arrival_ts AS valid_from,
       lead(arrival_ts) OVER (PARTITION BY city_id ORDER BY arrival_ts, arrival_seq) AS valid_to
FROM location_changes
