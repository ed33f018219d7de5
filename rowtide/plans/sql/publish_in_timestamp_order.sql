WITH usable AS (
    WITH messages AS (SELECT *, line_text AS msg_value FROM change_lines)
    SELECT file_name, line_no, msg_value, coalesce(event_ms, 0) AS event_ms FROM {{decoded}} WHERE well_formed
), messages AS (SELECT * FROM usable)
SELECT partition_id,
       row_number() OVER (PARTITION BY partition_id ORDER BY event_ms, file_name, line_no) - 1 AS log_offset,
       true_key AS msg_key, msg_value, event_ms
FROM (SELECT *, key_hash % (SELECT count(*) FROM topic_partitions) AS partition_id FROM {{routed}})
