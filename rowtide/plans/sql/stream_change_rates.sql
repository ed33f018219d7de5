WITH timed AS (SELECT op, make_timestamp(coalesce(1000 * nullif(event_ms, 0), epoch_us(arrived_at))) AS happened_at
               FROM {{changes}})
SELECT date_trunc('minute', happened_at) - to_minutes(back) AS window_start, count(*) FILTER (op = 'c') AS creates,
       count(*) FILTER (op = 'u') AS updates, count(*) FILTER (op = 'd') AS deletes,
       count(*) - creates - updates - deletes AS other_ops
FROM (SELECT *, unnest(range(5)) AS back FROM timed)
GROUP BY 1
