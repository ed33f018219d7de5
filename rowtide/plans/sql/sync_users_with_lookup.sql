WITH start AS {{users}},
     feed AS (SELECT *, row_number() OVER (ORDER BY seq) AS place FROM {{checked_changes}} WHERE status = 'ok'),
     steps AS {{steps}}
SELECT * FROM {{final_table}}
