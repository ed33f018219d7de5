WITH lines AS (
    SELECT writer, make_timestamp(epoch_us(logged_at)) AS logged_at, line_text,
           lag(line_text) OVER (PARTITION BY writer ORDER BY line_no) AS line_before
    FROM (SELECT DISTINCT * FROM sink_log)
), commits AS (
    SELECT *, regexp_extract_all(line_text, '\d+')::BIGINT[] AS numbers,
           CASE WHEN regexp_full_match(line_before,
                    'runCount = \d{1,9} - Record processed user = \d{1,9} - durationMs = \d{1,9}')
                THEN regexp_extract_all(line_before, '\d+')::BIGINT[] END AS progress
    FROM lines
    WHERE regexp_full_match(line_text, 'runCount = \d{1,9} - DB COMMIT (SUCCESS|FAILED) - records = \d{1,9}'
        || ' - totalDurationMs =\d{1,9} - commitDurationMs =\d{1,9} - sqlRetries = \d{1,9} - commitRetries = \d{1,9}')
), logged AS (
    SELECT writer, logged_at, numbers[1] AS run_no, regexp_extract(line_text, 'SUCCESS|FAILED') AS status,
           numbers[2] AS records, CASE WHEN progress[1] = numbers[1] THEN progress[3] END AS apply_ms,
           numbers[4] AS commit_ms, numbers[3] AS total_ms, numbers[5]::INT AS sql_retries,
           numbers[6]::INT AS commit_retries
    FROM commits
)
SELECT *, true AS is_new FROM logged ANTI JOIN {{attempts}} USING (writer, logged_at, run_no)
UNION ALL BY NAME
SELECT * EXCLUDE (attempt_id, place), false AS is_new FROM {{attempts}}
