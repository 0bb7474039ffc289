-- One value per partition offset, as first landed.
SELECT topic_partition, topic_offset, arg_min({'p': payload}, (arrival_ts, arrival_seq)).p AS value, min(arrival_ts) AS arrival_ts
FROM sale_messages GROUP BY 1, 2
