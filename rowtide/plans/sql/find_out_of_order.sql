WITH timed AS (SELECT seq, batch_id, user_id, coalesce(event_ms, 0) AS event_ms FROM {{changes}})
SELECT c.seq, c.user_id, c.event_ms, arg_min(newer.seq, (-newer.event_ms, newer.seq)) AS newer_seq,
       max(newer.event_ms) - c.event_ms AS behind_ms, bool_or(newer.batch_id = c.batch_id) AS within_batch
FROM timed c JOIN timed newer ON newer.user_id = c.user_id AND newer.seq < c.seq AND newer.event_ms > c.event_ms
GROUP BY c.seq, c.user_id, c.event_ms
