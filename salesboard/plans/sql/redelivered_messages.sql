-- Topic messages landed more than once.
SELECT topic_partition, topic_offset, count(*) AS n_copies, min(arrival_ts) AS first_arrival_ts,
       max(arrival_ts) AS last_arrival_ts,
       count(DISTINCT coalesce(payload, chr(0) || 'null')) = 1 AS same_payload
FROM sale_messages GROUP BY 1, 2 HAVING count(*) >= 2
