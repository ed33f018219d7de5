WITH all_steps AS {{arrival_steps}},
     failure AS (SELECT min(batch_id) AS batch_id FROM all_steps WHERE outcome = 'rejected'),
     steps AS (SELECT * FROM all_steps WHERE (batch_id >= (SELECT batch_id FROM failure)) IS NOT TRUE)
SELECT *, (SELECT batch_id FROM failure) AS failed_batch_id FROM {{final_table}}
