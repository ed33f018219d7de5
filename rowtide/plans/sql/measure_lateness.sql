WITH lags AS (SELECT max(event_ms) OVER (ORDER BY seq) - event_ms AS behind_ms FROM {{changes}} WHERE event_ms <> 0)
SELECT delay_s, count(behind_ms) AS changes, count(*) FILTER (behind_ms > 1000 * delay_s) AS late_changes,
       late_changes / nullif(changes, 0) AS late_share
FROM (SELECT unnest([1, 5, 30, 60, 300, 1800]) AS delay_s) LEFT JOIN lags ON true
GROUP BY delay_s
