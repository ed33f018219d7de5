WITH messages AS (SELECT DISTINCT seq, batch_id, user_id AS noted_user, msg_value, reason FROM enrichment_errors)
SELECT CASE WHEN well_formed THEN make_timestamp(1000 * nullif(event_ms, 0))::DATE END AS event_day,
       coalesce(e.reason, 'unknown') AS reason, count(*) AS changes, count(DISTINCT noted_user) AS users,
       count(DISTINCT batch_id) AS batches,
       count(DISTINCT noted_user) FILTER (profile_data IS NULL) AS users_still_missing
FROM {{decoded}} e LEFT JOIN {{current_versions}} v ON v.user_id = e.noted_user
GROUP BY 1, 2
