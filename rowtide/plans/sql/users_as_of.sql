WITH steps AS {{arrival_steps}},
     moments AS (SELECT unnest(['2025-05-12 21:00', '2025-05-13 00:00', '2025-05-13 03:00', '2025-05-13 06:00'])
                            ::TIMESTAMP AS as_of)
SELECT as_of, user_id, name, enriched_data, created_timestamp, last_modified_timestamp
FROM moments JOIN {{states}} ON place = 0 OR epoch_us(arrived_at) < epoch_us(as_of)
QUALIFY place = max(place) OVER (PARTITION BY as_of, user_id) AND op <> 'd'
