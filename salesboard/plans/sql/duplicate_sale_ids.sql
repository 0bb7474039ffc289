-- Sale ids landed more than once, redeliveries told from reused ids.
SELECT sale_id, count(*) AS n_landings,
       count(DISTINCT {'s': seller_id, 'c': city_id, 'a': sale_amount}) AS n_versions,
       CASE WHEN count(DISTINCT {'s': seller_id, 'c': city_id, 'a': sale_amount}) = 1 THEN 'redelivery' ELSE 'conflict' END AS kind,
       arg_min(arrival_seq, (arrival_ts, arrival_seq)) AS first_arrival_seq
FROM sale_arrivals WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) >= 2
