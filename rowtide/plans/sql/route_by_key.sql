WITH messages AS (SELECT *, line_text AS msg_value FROM change_lines)
SELECT file_name, line_no, true_key AS msg_key, key_hash % (SELECT count(*) FROM topic_partitions) AS partition_id
FROM {{routed}}
