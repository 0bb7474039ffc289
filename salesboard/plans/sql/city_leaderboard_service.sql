-- All stored city totals, highest first, with positions.
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC NULLS FIRST, city_name COLLATE "C") AS INTEGER) AS position,
       city_name AS cityName, coalesce(CAST(total_amount AS DOUBLE), 0.0) AS totalAmount
FROM city_totals
