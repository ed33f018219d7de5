SELECT attempt_id, writer, total_ms, median(total_ms::DOUBLE) OVER recent AS usual_ms
FROM {{attempts}}
WHERE status = 'SUCCESS'
WINDOW recent AS (PARTITION BY writer ORDER BY place ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 5 AND total_ms > 3 * usual_ms
