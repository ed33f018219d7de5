SELECT batch_id, count(*) AS records,
       count(*) FILTER (outcome = 'inserted') AS inserted, count(*) FILTER (outcome = 'updated') AS updated,
       count(*) FILTER (outcome = 'deleted') AS deleted, count(*) FILTER (outcome = 'ignored') AS ignored,
       count(*) FILTER (outcome = 'rejected') AS rejected
FROM {{arrival_steps}}
WHERE place > 0
GROUP BY batch_id
