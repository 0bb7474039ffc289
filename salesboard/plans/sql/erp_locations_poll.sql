-- City rows above the last id seen (0), ids as text.
SELECT CAST(city_id AS VARCHAR) AS city_id, city_name FROM locations WHERE city_id > 0
