WITH messages AS (SELECT DISTINCT * FROM change_topic)
SELECT partition_id, log_offset, true_key AS new_key, key_hash % 60 AS new_partition,
       row_number() OVER (PARTITION BY key_hash % 60 ORDER BY appended_at, partition_id, log_offset) - 1 AS new_offset
FROM {{routed}}
