WITH start AS (SELECT * FROM {{users}} WHERE false),
     messages AS (SELECT *, line_text AS msg_value FROM change_lines),
     feed AS (SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS place
              FROM {{decoded}} WHERE well_formed AND len(unknown_fields) = 0),
     steps AS {{steps}}
SELECT * FROM {{final_table}}
