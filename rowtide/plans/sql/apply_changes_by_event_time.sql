WITH start AS {{users}},
     feed AS (SELECT *, row_number() OVER (ORDER BY coalesce(event_ms, 0), seq) AS place FROM {{changes}}),
     steps AS {{steps}}
SELECT * FROM {{final_table}}
