-- City name from the current city table, matched on the id's decimal text.
SELECT s.arrival_seq, s.city_id, coalesce(l.city_name, 'Pending...') AS city_name
FROM sale_arrivals s LEFT JOIN locations l ON s.city_id = CAST(l.city_id AS VARCHAR)
