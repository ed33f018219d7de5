SELECT seq, batch_id, user_id,
       max(seq) FILTER (outcome = 'inserted') OVER (PARTITION BY user_id ORDER BY place) AS created_by_seq
FROM {{arrival_steps}}
QUALIFY op = 'c' AND valid AND present
