WITH by_arrival AS (WITH steps AS {{arrival_steps}} SELECT * FROM {{final_table}}),
     by_time AS (
         WITH start AS {{users}},
              feed AS (SELECT *, row_number() OVER (ORDER BY coalesce(event_ms, 0), seq) AS place FROM {{changes}}),
              steps AS {{steps}}
         SELECT * FROM {{final_table}})
SELECT user_id, by_arrival.name AS arrival_name, by_time.name AS event_time_name
FROM by_arrival FULL JOIN by_time USING (user_id)
WHERE by_arrival.name IS DISTINCT FROM by_time.name
