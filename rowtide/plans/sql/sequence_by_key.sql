SELECT seq, user_id, row_number() OVER (PARTITION BY user_id ORDER BY seq) AS arrival_pos,
       row_number() OVER (PARTITION BY user_id ORDER BY coalesce(event_ms, 0), seq) AS time_pos,
       lag(seq) OVER (PARTITION BY user_id ORDER BY seq) AS previous_seq
FROM {{changes}}
WHERE user_id IS NOT NULL
