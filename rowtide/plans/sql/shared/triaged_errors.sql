-- Each change of the error table once, with the outcome of retrying it.
WITH messages AS (SELECT DISTINCT seq, msg_value FROM enrichment_errors),
     errors AS (SELECT * REPLACE (CASE WHEN well_formed THEN user_id END AS user_id) FROM {{decoded}})
SELECT seq, op, user_id, errors.name, created_ms, modified_ms, event_ms,
       CASE WHEN user_id IS NULL OR op IS NULL OR op NOT IN ('c', 'u', 'd') THEN 'unusable'
            WHEN epoch_us(last_modified_timestamp) >= 1000 * coalesce(event_ms, 0) THEN 'superseded'
            WHEN profile_data IS NULL THEN 'waiting'
            ELSE 'released' END AS verdict,
       CASE WHEN verdict = 'released' THEN profile_data END AS enriched_data
FROM errors LEFT JOIN enriched_user USING (user_id) LEFT JOIN {{current_versions}} USING (user_id)
