WITH timed AS (SELECT seq, batch_id, user_id, coalesce(event_ms, 0) AS event_ms
               FROM {{changes}} WHERE user_id IS NOT NULL),
     marked AS (
         SELECT seq, user_id, event_ms,
                coalesce(max(event_ms) OVER (ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                         - event_ms > 5000, false) AS is_late
         FROM timed)
SELECT *, CASE WHEN NOT is_late THEN row_number() OVER (PARTITION BY user_id, is_late ORDER BY event_ms, seq) END
              AS release_pos
FROM marked
