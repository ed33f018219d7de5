WITH all_steps AS {{arrival_steps}},
     latest AS (WITH steps AS (SELECT * FROM all_steps) SELECT * FROM {{final_table}}),
     good AS (
         WITH steps AS (SELECT * FROM all_steps WHERE place = 0 OR arrived_at < TIMESTAMPTZ '2025-05-12 20:00:00+00')
         SELECT * FROM {{final_table}})
SELECT user_id, CASE WHEN user_id IN (SELECT user_id FROM latest) THEN 'replace' ELSE 'insert' END AS action,
       name, enriched_data, created_timestamp, last_modified_timestamp
FROM (SELECT * FROM good EXCEPT SELECT * FROM latest)
UNION ALL BY NAME
SELECT user_id, 'delete' AS action FROM latest ANTI JOIN good USING (user_id)
