-- Each staged change once, with the row that it would write.
SELECT DISTINCT seq, op, user_id, name, enriched_data,
       make_timestamp(1000 * coalesce(nullif(created_ms, 0), event_ms)) AS created_timestamp,
       make_timestamp(1000 * coalesce(nullif(modified_ms, 0), event_ms)) AS last_modified_timestamp,
       length(user_id) <= 64 AND length(name) <= 255 AND enriched_data IS NOT NULL AS valid
FROM staged_changes
