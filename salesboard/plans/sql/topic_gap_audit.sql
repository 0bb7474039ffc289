-- Runs of offsets between a partition's least and greatest one that no message has.
WITH m AS (
  SELECT DISTINCT topic_partition, topic_offset FROM sale_messages
), s AS (
  SELECT topic_partition, topic_offset, lag(topic_offset) OVER (PARTITION BY topic_partition ORDER BY topic_offset) AS before FROM m
)
SELECT topic_partition, before + 1 AS first_missing, topic_offset - 1 AS last_missing, topic_offset - before - 1 AS n_missing
FROM s WHERE topic_offset - before > 1
