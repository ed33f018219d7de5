WITH start AS {{users}},
     feed AS (SELECT *, row_number() OVER (ORDER BY appended_at, partition_id, log_offset) AS place
              FROM {{decoded_topic}} WHERE well_formed AND len(unknown_fields) = 0),
     steps AS {{steps}}
SELECT * FROM {{final_table}}
