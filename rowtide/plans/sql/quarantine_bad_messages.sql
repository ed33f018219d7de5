SELECT partition_id, log_offset,
       CASE WHEN NOT well_formed THEN 'malformed'
            WHEN len(unknown_fields) > 0 THEN 'unknown_field'
            WHEN op IS NULL OR op NOT IN ('c', 'u', 'd') THEN 'bad_op'
            WHEN image IS NULL THEN 'no_image'
            WHEN user_id IS NULL THEN 'null_key' END AS reason,
       msg_value
FROM {{decoded_topic}}
WHERE reason IS NOT NULL
