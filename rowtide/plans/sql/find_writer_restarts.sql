WITH marked AS (SELECT *, coalesce(run_no <= lag(run_no) OVER (PARTITION BY writer ORDER BY place), true) AS begins
                FROM {{attempts}}),
     lives AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY writer ORDER BY place) AS life_no FROM marked)
SELECT writer, life_no, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS attempts,
       max(run_no) - min(run_no) + 1 - count(*) AS lost_reports, arg_max(status, place) AS last_status
FROM lives
GROUP BY writer, life_no
