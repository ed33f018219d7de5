WITH timed AS (SELECT seq, user_id, op, event_ms, epoch_us(arrived_at) AS came_us FROM {{changes}} WHERE event_ms <> 0)
SELECT c.seq, c.user_id, c.op, min(late.seq) AS create_seq,
       arg_min((late.came_us - c.came_us) // 1000, late.seq) AS waited_ms
FROM timed c JOIN timed late ON late.user_id = c.user_id
WHERE c.op IN ('u', 'd') AND late.op = 'c' AND late.seq > c.seq AND late.event_ms < c.event_ms
  AND late.came_us - c.came_us <= 600000000
GROUP BY c.seq, c.user_id, c.op
