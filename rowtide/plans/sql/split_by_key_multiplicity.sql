SELECT seq, batch_id, user_id, count(*) OVER (PARTITION BY user_id, batch_id) AS changes_in_batch,
       CASE WHEN changes_in_batch = 1 THEN 'single' ELSE 'multiple' END AS lane
FROM {{changes}}
WHERE user_id IS NOT NULL
