WITH steps AS {{arrival_steps}},
     batch_ends AS (
         SELECT batch_id, user_id, place,
                CASE WHEN op <> 'd' THEN struct_pack(name, enriched_data, created_timestamp, last_modified_timestamp)
                END AS after_row
         FROM {{states}}
         QUALIFY place = max(place) OVER (PARTITION BY user_id, batch_id)),
     pairs AS (SELECT *, lag(after_row) OVER (PARTITION BY user_id ORDER BY place) AS before_row FROM batch_ends)
SELECT batch_id, user_id,
       CASE WHEN before_row IS NULL THEN 'insert' WHEN after_row IS NULL THEN 'delete' ELSE 'replace' END AS action,
       after_row.*
FROM pairs
WHERE place > 0 AND before_row IS DISTINCT FROM after_row
