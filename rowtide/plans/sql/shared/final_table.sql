-- The rows that are left after all "steps".
SELECT user_id, name, enriched_data, created_timestamp, last_modified_timestamp
FROM {{states}}
QUALIFY place = max(place) OVER (PARTITION BY user_id) AND op <> 'd'
