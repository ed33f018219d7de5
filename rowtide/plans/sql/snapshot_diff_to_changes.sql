WITH repairs AS (
    SELECT *, CASE WHEN target_name IS NULL THEN ['c']
                   WHEN source_name IS NULL THEN ['d']
                   WHEN creation_differs THEN ['d', 'c']
                   WHEN source_name <> target_name OR modification_differs THEN ['u'] END AS ops
    FROM {{source_and_target}}
)
SELECT user_id, list_position(ops, op)::INT AS step_no, op, CASE WHEN op <> 'c' THEN target_name END AS before_name,
       CASE WHEN op <> 'd' THEN source_name END AS after_name
FROM (SELECT *, unnest(ops) AS op FROM repairs)
