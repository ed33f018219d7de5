WITH topic AS (SELECT DISTINCT * FROM change_topic),
     sizes AS (SELECT partition_id, count(log_offset) AS records,
                      coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes,
                      count(DISTINCT msg_key) AS distinct_keys
               FROM topic FULL JOIN topic_partitions USING (partition_id) GROUP BY 1),
     tops AS (SELECT partition_id, msg_key, count(*) AS key_records FROM topic WHERE msg_key IS NOT NULL GROUP BY 1, 2
              QUALIFY row_number() OVER (PARTITION BY partition_id ORDER BY key_records DESC, msg_key) = 1)
SELECT sizes.*, msg_key AS top_key, coalesce(key_records, 0) AS top_key_records,
       records / nullif(avg(records) OVER (), 0) AS load_ratio
FROM sizes LEFT JOIN tops USING (partition_id)
