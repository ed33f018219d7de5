SELECT seq, batch_id, op,
       CASE WHEN op IS NULL OR op NOT IN ('c', 'u', 'd') THEN 'bad_op'
            WHEN image IS NULL THEN 'no_image'
            WHEN user_id IS NULL THEN 'null_key' END AS reason
FROM {{changes}}
WHERE reason IS NOT NULL
