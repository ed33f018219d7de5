WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, batch_id) AS in_batch
    FROM {{changes}} WHERE user_id IS NOT NULL AND op IN ('c', 'u', 'd')
), histories AS (
    SELECT regexp_replace(string_agg(op, '' ORDER BY seq), 'u+', 'u', 'g') AS ops, count(*) AS total,
           count(*) FILTER (in_batch = 1) AS lone
    FROM counted GROUP BY user_id
)
SELECT CASE WHEN ops IN ('c', 'cu', 'cd', 'cud', 'u', 'ud', 'd') THEN ops ELSE 'other' END AS pattern,
       count(*) AS users, sum(total)::BIGINT AS changes, sum(lone)::BIGINT AS lone_changes
FROM histories
GROUP BY pattern
