SELECT partition_id, log_offset, op,
       before_doc ->> '$.userId' AS before_user_id, before_doc ->> '$.name' AS before_name,
       coalesce((before_doc ->> '$.createdTimestamp')::BIGINT, before_default) AS before_created_ms,
       coalesce((before_doc ->> '$.lastModifiedTimestamp')::BIGINT, before_default) AS before_modified_ms,
       after_doc ->> '$.userId' AS after_user_id, after_doc ->> '$.name' AS after_name,
       coalesce((after_doc ->> '$.createdTimestamp')::BIGINT, after_default) AS after_created_ms,
       coalesce((after_doc ->> '$.lastModifiedTimestamp')::BIGINT, after_default) AS after_modified_ms,
       coalesce(event_ms, 0) AS event_ms
FROM (SELECT *, CASE WHEN before_doc IS NOT NULL THEN 0 END AS before_default,
             CASE WHEN after_doc IS NOT NULL THEN 0 END AS after_default
      FROM {{decoded_topic}} WHERE well_formed)
