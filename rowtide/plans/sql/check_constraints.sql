SELECT seq, user_id, op,
       CASE WHEN length(user_id) > 64 THEN 'long_user_id' WHEN name IS NULL THEN 'null_name' ELSE 'long_name' END
           AS violation
FROM {{arrival_steps}}
WHERE user_id IS NOT NULL AND NOT valid AND (op = 'c' AND NOT present OR op = 'u' AND present)
