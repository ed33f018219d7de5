SELECT seq, batch_id, op, user_id, name, coalesce(created_ms, 0) AS created_ms,
       coalesce(modified_ms, 0) AS modified_ms, coalesce(event_ms, 0) AS event_ms, enriched_data
FROM {{changes}}
