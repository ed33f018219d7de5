SELECT seq, op, user_id, name, enriched_data, coalesce(created_ms, 0) AS created_ms,
       coalesce(modified_ms, 0) AS modified_ms, coalesce(event_ms, 0) AS event_ms
FROM {{changes}}
WHERE user_id IS NOT NULL AND op IN ('c', 'u', 'd')
