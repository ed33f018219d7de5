WITH steps AS (SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at) FROM {{arrival_steps}})
SELECT user_id, count(*) FILTER (op <> 'd') OVER history AS version_no, name, arrived_at AS valid_from,
       lead(arrived_at) OVER history AS valid_to, lead(op) OVER history AS closed_by
FROM {{states}}
WINDOW history AS (PARTITION BY user_id ORDER BY place)
QUALIFY op <> 'd'
