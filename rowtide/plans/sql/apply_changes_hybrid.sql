WITH start AS {{users}},
     feed AS (SELECT *, row_number() OVER (ORDER BY event_ms, seq) AS place
              FROM (SELECT DISTINCT * FROM staged_changes)),
     steps AS {{steps}}
SELECT *, CASE (SELECT count(*) FROM feed WHERE feed.user_id = t.user_id)
               WHEN 0 THEN 'untouched' WHEN 1 THEN 'single' ELSE 'multiple' END AS lane
FROM {{final_table}} t
