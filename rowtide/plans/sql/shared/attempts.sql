-- Each commit attempt once, with its time in UTC and its place among its writer's attempts.
SELECT * REPLACE (make_timestamp(epoch_us(logged_at)) AS logged_at),
       row_number() OVER (PARTITION BY writer ORDER BY logged_at, attempt_id) AS place
FROM (SELECT DISTINCT * FROM sink_metrics)
