WITH updates AS (SELECT * FROM {{staged}} WHERE op = 'u' AND valid QUALIFY seq = max(seq) OVER (PARTITION BY user_id))
SELECT user_id, coalesce(u.name, t.name) AS name, coalesce(u.enriched_data, t.enriched_data) AS enriched_data,
       t.created_timestamp, coalesce(u.last_modified_timestamp, t.last_modified_timestamp) AS last_modified_timestamp
FROM {{users}} t LEFT JOIN updates u USING (user_id)
