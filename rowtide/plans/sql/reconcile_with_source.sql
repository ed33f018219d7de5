SELECT date_trunc('month', created_at)::DATE AS created_month,
       CASE WHEN target_name IS NULL THEN 'missing_in_target'
            WHEN source_name IS NULL THEN 'missing_in_source'
            WHEN source_name <> target_name THEN 'name_differs'
            WHEN creation_differs OR modification_differs THEN 'time_differs'
            ELSE 'equal' END AS verdict,
       count(*) AS users
FROM {{source_and_target}}
GROUP BY 1, 2
