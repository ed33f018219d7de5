WITH hours AS (
    SELECT date_trunc('hour', logged_at) AS hour_start, count(*) AS attempts,
           count(*) FILTER (status = 'FAILED') AS failures,
           coalesce(sum(records) FILTER (status = 'SUCCESS'), 0)::BIGINT AS committed_records,
           avg(total_ms) FILTER (status = 'SUCCESS') AS mean_total_ms, max(commit_ms) AS max_commit_ms,
           sum(sql_retries + commit_retries)::BIGINT AS retries
    FROM {{attempts}} GROUP BY 1
)
SELECT *, (SELECT sum(failures) / sum(attempts) FROM hours day
           WHERE day.hour_start BETWEEN hours.hour_start - INTERVAL 23 HOURS AND hours.hour_start) AS failure_share_24h
FROM hours
