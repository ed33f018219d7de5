-- The table "start" as creates, then the changes of "feed" by their "place", each with what it does.
SELECT *,
       CASE WHEN place = 0 THEN 'stored'
            WHEN op = 'c' AND valid AND NOT present THEN 'inserted'
            WHEN op = 'u' AND valid AND present THEN 'updated'
            WHEN op = 'd' AND present THEN 'deleted'
            WHEN op IN ('u', 'd') AND user_id IS NOT NULL AND NOT present THEN 'ignored'
            ELSE 'rejected' END AS outcome
FROM (
    SELECT *,
           coalesce(max(place) FILTER (op = 'c' AND valid) OVER earlier, -2)
               > coalesce(max(place) FILTER (op = 'd') OVER earlier, -1) AS present
    FROM (
        SELECT *,
               coalesce(length(user_id) <= 64 AND length(name) <= 255 AND enriched_data IS NOT NULL, false) AS valid,
               make_timestamp(1000 * coalesce(nullif(created_ms, 0), event_ms, 0)) AS created_timestamp,
               make_timestamp(1000 * coalesce(nullif(modified_ms, 0), event_ms, 0)) AS last_modified_timestamp
        FROM feed
        UNION ALL BY NAME
        SELECT *, 0 AS place, 'c' AS op, true AS valid FROM start
    )
    WINDOW earlier AS (PARTITION BY user_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
