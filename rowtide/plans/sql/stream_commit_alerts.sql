WITH attempts AS {{attempts}},
     failures AS (SELECT *, place - row_number() OVER (PARTITION BY writer ORDER BY place) AS run
                  FROM attempts WHERE status = 'FAILED')
SELECT attempt_id, 'failing' AS alert, writer, logged_at AS raised_at
FROM failures
QUALIFY row_number() OVER (PARTITION BY writer, run ORDER BY place) = 3
UNION ALL
SELECT attempt_id, 'silent', writer, logged_at + INTERVAL 3 MINUTES
FROM attempts
QUALIFY coalesce(lead(logged_at) OVER (PARTITION BY writer ORDER BY place), max(logged_at) OVER ())
    > logged_at + INTERVAL 3 MINUTES
