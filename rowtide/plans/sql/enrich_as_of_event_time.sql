SELECT seq, c.user_id, lookup_id, profile_data AS enriched_data
FROM {{changes}} c
ASOF LEFT JOIN {{versions}} v
    ON c.user_id = v.user_id AND coalesce(1000 * nullif(event_ms, 0), epoch_us(arrived_at)) >= epoch_us(valid_from)
WHERE c.user_id IS NOT NULL
