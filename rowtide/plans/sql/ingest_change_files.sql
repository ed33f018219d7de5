WITH messages AS (SELECT *, line_text AS msg_value FROM change_lines)
SELECT file_name, count(*) AS lines, count(*) FILTER (NOT well_formed) AS malformed,
       count(*) FILTER (well_formed AND op = 'c') AS creates, count(*) FILTER (well_formed AND op = 'u') AS updates,
       count(*) FILTER (well_formed AND op = 'd') AS deletes,
       lines - malformed - creates - updates - deletes AS other_ops,
       min(nullif(event_ms, 0)) FILTER (well_formed) AS first_event_ms,
       max(nullif(event_ms, 0)) FILTER (well_formed) AS last_event_ms
FROM {{decoded}}
GROUP BY file_name
