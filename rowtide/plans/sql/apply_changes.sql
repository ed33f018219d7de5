WITH steps AS {{arrival_steps}}
SELECT * FROM {{final_table}}
