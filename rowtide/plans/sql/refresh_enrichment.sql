SELECT user_id, name, coalesce(profile_data, t.enriched_data) AS enriched_data, created_timestamp,
       last_modified_timestamp, coalesce(profile_data, t.enriched_data) <> t.enriched_data AS refreshed
FROM {{users}} t LEFT JOIN {{current_versions}} USING (user_id)
