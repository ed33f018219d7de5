SELECT seq, c.user_id, fetched.profile_data AS enriched_data,
       live.profile_data IS DISTINCT FROM fetched.profile_data AS stale
FROM {{changes}} c
ASOF LEFT JOIN {{versions}} live ON c.user_id = live.user_id AND arrived_at >= live.valid_from
ASOF LEFT JOIN {{versions}} fetched
    ON c.user_id = fetched.user_id AND epoch_us(arrived_at) // 3600000000 * 3600000000 >= epoch_us(fetched.valid_from)
WHERE c.user_id IS NOT NULL
