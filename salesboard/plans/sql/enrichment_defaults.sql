-- Every landed sale with the enrichment defaults.
SELECT arrival_seq, sale_id, seller_id, city_id, sale_amount, 'Pending...' AS city_name, 0.0::DOUBLE AS target_amount, 0.0::DOUBLE AS performance
FROM sale_arrivals
