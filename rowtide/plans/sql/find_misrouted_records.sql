WITH messages AS (SELECT DISTINCT * FROM change_topic)
SELECT partition_id, log_offset, true_key AS user_id, expected_partition,
       partition_id <> expected_partition AS wrong_partition, msg_key IS DISTINCT FROM true_key AS wrong_key
FROM (SELECT *, key_hash % (SELECT count(*) FROM topic_partitions) AS expected_partition FROM {{routed}})
WHERE wrong_partition OR wrong_key
