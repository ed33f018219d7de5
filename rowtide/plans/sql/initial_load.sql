SELECT user_id, name, 'ENRICHED-' || user_id AS enriched_data,
       coalesce(make_timestamp(1000 * created), TIMESTAMP '2025-05-12 18:00') AS created_timestamp,
       coalesce(make_timestamp(1000 * modified), TIMESTAMP '2025-05-12 18:00') AS last_modified_timestamp
FROM {{source_users}}
