WITH steps AS {{arrival_steps}}
SELECT seq, user_id, op
FROM {{states}}
WINDOW whole AS (PARTITION BY user_id)
QUALIFY place = max(place) OVER (PARTITION BY user_id, outcome)
    AND CASE outcome WHEN 'deleted' THEN min(place) OVER whole = 0
                     WHEN 'inserted' THEN arg_max(op, place) OVER whole <> 'd'
                     WHEN 'updated' THEN place = max(place) OVER whole END
