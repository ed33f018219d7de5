SELECT p.partition_id, count(DISTINCT log_offset) AS pending_records, min(log_offset) AS next_offset,
       make_timestamp(epoch_us(min(appended_at))) AS oldest_pending,
       coalesce(((SELECT epoch_us(max(appended_at)) FROM change_topic) - epoch_us(min(appended_at))) // 1000, 0)
           AS lag_ms
FROM topic_partitions p
LEFT JOIN change_topic t ON t.partition_id = p.partition_id AND coalesce(log_offset >= committed_offset, true)
GROUP BY p.partition_id
