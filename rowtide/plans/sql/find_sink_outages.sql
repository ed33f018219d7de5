WITH attempts AS {{attempts}},
     failures AS (SELECT *, place - row_number() OVER (PARTITION BY writer ORDER BY place) AS run
                  FROM attempts WHERE status = 'FAILED'),
     outages AS (SELECT arg_min(attempt_id, place) AS first_attempt_id, writer, min(logged_at) AS started_at,
                        count(*) AS failed_attempts, sum(sql_retries + commit_retries)::BIGINT AS retries,
                        max(place) + 1 AS place
                 FROM failures GROUP BY writer, run)
SELECT first_attempt_id, writer, started_at, failed_attempts, retries, logged_at AS recovered_at,
       (epoch_us(logged_at) - epoch_us(started_at)) // 1000 AS downtime_ms
FROM outages LEFT JOIN attempts USING (writer, place)
