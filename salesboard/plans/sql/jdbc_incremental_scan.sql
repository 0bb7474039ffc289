-- City rows above offset 0 with the next offset.
SELECT city_id, city_name, max(city_id) OVER () AS next_offset FROM locations WHERE city_id > 0
