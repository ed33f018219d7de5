WITH timed AS (SELECT seq, user_id, op, make_timestamp(epoch_us(arrived_at)) AS came_at
               FROM {{changes}} WHERE user_id IS NOT NULL),
     marked AS (SELECT *, came_at - lag(came_at) OVER (PARTITION BY user_id ORDER BY came_at, seq) AS pause FROM timed),
     bursts AS (SELECT *, count(*) FILTER (pause >= INTERVAL 60 SECONDS)
                              OVER (PARTITION BY user_id ORDER BY came_at, seq) AS burst
                FROM marked)
SELECT user_id, min(came_at) AS started_at, max(came_at) AS ended_at, count(*) AS changes,
       coalesce(min(seq) FILTER (op = 'c') < max(seq) FILTER (op = 'd'), false) AS created_and_deleted
FROM bursts
GROUP BY user_id, burst
HAVING count(*) > 1
