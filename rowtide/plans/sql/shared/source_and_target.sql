SELECT user_id, s.name AS source_name, t.name AS target_name,
       coalesce(t.created_timestamp, make_timestamp(1000 * s.created)) AS created_at,
       s.created <> epoch_us(t.created_timestamp) // 1000 AS creation_differs,
       s.modified <> epoch_us(t.last_modified_timestamp) // 1000 AS modification_differs
FROM {{source_users}} s FULL JOIN {{users}} t USING (user_id)
