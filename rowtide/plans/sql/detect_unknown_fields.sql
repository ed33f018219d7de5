SELECT field.place AS place, field.name AS field_name, count(*) AS records,
       make_timestamp(epoch_us(min(appended_at))) AS first_seen, make_timestamp(epoch_us(max(appended_at))) AS last_seen
FROM (SELECT appended_at, unnest(unknown_fields) AS field FROM {{decoded_topic}} WHERE well_formed)
GROUP BY 1, 2
