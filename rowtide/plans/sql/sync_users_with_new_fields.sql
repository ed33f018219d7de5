WITH start AS {{users}},
     feed AS (SELECT *, row_number() OVER (ORDER BY appended_at, partition_id, log_offset) AS place,
                     json_type(image, '$.locale') AS locale_type, json_type(image, '$.tier') AS tier_type
              FROM {{decoded_topic}} WHERE well_formed),
     steps AS {{steps}}
SELECT user_id, arg_max_null(name, place) AS name,
       arg_max_null(CASE WHEN locale_type = 'VARCHAR' THEN image ->> '$.locale' END, place)
           FILTER (op = 'c' OR locale_type IN ('VARCHAR', 'NULL')) AS locale,
       arg_max_null(CASE WHEN tier_type = 'VARCHAR' THEN image ->> '$.tier' END, place)
           FILTER (op = 'c' OR tier_type IN ('VARCHAR', 'NULL')) AS tier
FROM {{states}}
GROUP BY user_id
HAVING arg_max(op, place) <> 'd'
