SELECT * FROM {{users}}
UNION ALL
SELECT user_id, name, enriched_data, created_timestamp, last_modified_timestamp
FROM {{staged}}
WHERE op = 'c' AND valid AND user_id NOT IN (SELECT user_id FROM enriched_user)
QUALIFY seq = min(seq) OVER (PARTITION BY user_id)
