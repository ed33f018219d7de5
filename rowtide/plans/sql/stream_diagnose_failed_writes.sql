WITH changes AS (SELECT * REPLACE (coalesce(event_ms, 0) AS event_ms) FROM {{arrival_steps}}
                 WHERE place > 0 AND user_id IS NOT NULL)
SELECT f.seq, f.batch_id, f.user_id,
       CASE WHEN f.op IS NULL OR f.op NOT IN ('c', 'u', 'd') THEN 'bad_op'
            WHEN NOT f.valid THEN 'limit'
            ELSE 'duplicate_key' END AS failure,
       s.seq AS newer_seq, s.event_ms - f.event_ms AS behind_ms
FROM (SELECT * FROM changes WHERE outcome = 'rejected') f
LEFT JOIN (SELECT * FROM changes WHERE outcome <> 'rejected') s
       ON s.user_id = f.user_id AND s.batch_id = f.batch_id AND s.seq < f.seq AND s.event_ms > f.event_ms
QUALIFY row_number() OVER (PARTITION BY f.seq ORDER BY s.event_ms DESC, s.seq) = 1
