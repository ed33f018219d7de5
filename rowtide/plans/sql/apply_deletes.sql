SELECT * FROM {{users}} t
WHERE NOT EXISTS (SELECT 1 FROM staged_changes s WHERE s.op = 'd' AND s.user_id = t.user_id)
