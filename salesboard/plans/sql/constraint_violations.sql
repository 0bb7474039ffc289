-- Seller export rows breaking a declared rule, one row per row and rule.
WITH d AS (SELECT seller_id FROM seller_roster GROUP BY 1 HAVING count(*) >= 2)
SELECT 'duplicate_key' AS rule, seller_id, seller_name, city_id FROM seller_roster WHERE seller_id IN (SELECT seller_id FROM d)
UNION ALL SELECT 'null_name', seller_id, seller_name, city_id FROM seller_roster WHERE seller_name IS NULL
UNION ALL SELECT 'name_too_long', seller_id, seller_name, city_id FROM seller_roster WHERE length(seller_name) > 100
UNION ALL SELECT 'unknown_city', seller_id, seller_name, city_id FROM seller_roster
  WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM locations)
