WITH start AS {{users}},
     feed AS (SELECT *, row_number() OVER (ORDER BY seq) AS place FROM {{triaged_errors}} WHERE verdict = 'released'),
     steps AS {{steps}}
SELECT * FROM {{final_table}}
