WITH steps AS {{arrival_steps}}
SELECT seq, user_id, op, before_image.name AS claimed_name,
       lag(name) OVER (PARTITION BY user_id ORDER BY place) AS stored_name
FROM {{states}}
QUALIFY op <> 'c' AND before_image.user_id = user_id AND claimed_name <> stored_name
