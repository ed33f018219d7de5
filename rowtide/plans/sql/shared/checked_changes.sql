-- The changes that name a user, enriched as of their arrival.
SELECT * REPLACE (profile_data AS enriched_data),
       CASE WHEN seq > first_failure THEN 'skipped' WHEN seq = first_failure THEN 'failed' ELSE 'ok' END AS status
FROM (
    SELECT c.*, v.profile_data,
           min(seq) FILTER (v.profile_data IS NULL) OVER (PARTITION BY c.user_id, batch_id) AS first_failure
    FROM {{changes}} c
    ASOF LEFT JOIN {{versions}} v ON c.user_id = v.user_id AND c.arrived_at >= v.valid_from
    WHERE c.user_id IS NOT NULL
)
