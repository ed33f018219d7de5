WITH messages AS (SELECT *, line_text AS msg_value FROM change_lines)
SELECT partition_id, row_number() OVER (PARTITION BY partition_id ORDER BY file_name, line_no) - 1 AS log_offset,
       true_key AS msg_key, msg_value
FROM (SELECT *, key_hash % (SELECT count(*) FROM topic_partitions) AS partition_id FROM {{routed}})
