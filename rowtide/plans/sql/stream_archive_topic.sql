SELECT date_trunc('hour', make_timestamp(epoch_us(appended_at))) AS hour_start, partition_id, count(*) AS records,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes
FROM (SELECT DISTINCT * FROM change_topic)
GROUP BY 1, 2
