SELECT seq, user_id, op, profile_data AS enriched_data,
       CASE WHEN lookup_id IS NULL THEN 'missing' WHEN profile_data IS NULL THEN 'withdrawn' ELSE 'ok' END AS status
FROM {{changes}} LEFT JOIN {{current_versions}} USING (user_id)
WHERE user_id IS NOT NULL
