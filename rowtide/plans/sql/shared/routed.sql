-- The rows of "messages" whose msg_value gives a key, with that key and the absolute value of its 32-bit hash.
WITH images AS (
    SELECT *, CASE WHEN coalesce(json_type(doc, '$.after'), 'NULL') = 'NULL' THEN doc -> '$.before'
                   ELSE doc -> '$.after' END AS image
    FROM (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value ELSE 'null' END::JSON AS doc FROM messages)
), keyed AS (
    SELECT *, image ->> '$.userId' AS true_key
    FROM images
    WHERE json_type(image, '$.userId') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
), encoded AS (
    SELECT *, flatten([CASE WHEN point < 65536 THEN [point]
                            ELSE [55296 + (point - 65536) // 1024, 56320 + (point - 65536) % 1024] END
                       FOR point IN [unicode(true_key[i])::BIGINT FOR i IN range(1, length(true_key) + 1)]]) AS units
    FROM keyed
)
SELECT *, least(unsigned, 4294967296 - unsigned) AS key_hash
FROM (SELECT *, list_reduce([0::BIGINT] || units, lambda h, unit: (31 * h + unit) % 4294967296) AS unsigned
      FROM encoded)
