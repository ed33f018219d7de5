-- The "steps" that took effect, each with its user's row afterwards.
SELECT * REPLACE (
    last_value(CASE WHEN op = 'c' THEN created_timestamp END IGNORE NULLS)
        OVER (PARTITION BY user_id ORDER BY place) AS created_timestamp)
FROM steps
WHERE outcome NOT IN ('ignored', 'rejected')
