WITH steps AS {{arrival_steps}}
SELECT *, (SELECT count(*) FROM steps s WHERE s.user_id = t.user_id AND outcome IN ('inserted', 'updated')) AS writes
FROM {{final_table}} t
