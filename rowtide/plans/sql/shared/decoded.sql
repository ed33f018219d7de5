-- The rows of "messages" with the envelope in msg_value read into columns.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value ELSE 'null' END::JSON AS doc FROM messages
), spelled AS (
    SELECT *, doc ->> '$.timestamp' AS time_text,
           CASE WHEN json_type(doc, '$.after') = 'OBJECT' THEN doc -> '$.after' END AS after_doc,
           CASE WHEN json_type(doc, '$.before') = 'OBJECT' THEN doc -> '$.before' END AS before_doc
    FROM documents
), timed AS (
    SELECT *, coalesce(after_doc, before_doc) AS image,
           CASE WHEN regexp_full_match(time_text, '-?\d+') THEN try_cast(time_text AS BIGINT)
                WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                THEN epoch_us(try_cast(time_text AS TIMESTAMPTZ)) // 1000 END AS event_ms
    FROM spelled
)
SELECT *, doc ->> '$.op' AS op, image ->> '$.userId' AS user_id, image ->> '$.name' AS name,
       'ENRICHED-' || (image ->> '$.userId') AS enriched_data,
       try_cast(image ->> '$.createdTimestamp' AS BIGINT) AS created_ms,
       try_cast(image ->> '$.lastModifiedTimestamp' AS BIGINT) AS modified_ms,
       json_type(doc) = 'OBJECT'
           AND coalesce(json_type(doc, '$.op'), 'NULL') IN ('NULL', 'VARCHAR')
           AND (time_text IS NULL OR event_ms IS NOT NULL)
           AND list_has_all(['NULL', 'OBJECT'], json_type(doc, ['$.before', '$.after']))
           AND list_has_all(['NULL', 'VARCHAR', 'BIGINT', 'UBIGINT'],
                            json_type(doc, ['$.before.userId', '$.before.name', '$.after.userId', '$.after.name']))
           AND len([sent FOR sent IN json_extract_string(doc, ['$.before.createdTimestamp', '$.after.createdTimestamp',
                        '$.before.lastModifiedTimestamp', '$.after.lastModifiedTimestamp'])
                    IF NOT regexp_full_match(sent, '-?\d+')]) = 0 AS well_formed,
       [{'place': 'envelope', 'name': field} FOR field IN json_keys(doc)
        IF field NOT IN ('op', 'before', 'after', 'timestamp')]
           .list_concat([{'place': 'before', 'name': field} FOR field IN json_keys(before_doc)
                         IF field NOT IN ('userId', 'name', 'createdTimestamp', 'lastModifiedTimestamp')])
           .list_concat([{'place': 'after', 'name': field} FOR field IN json_keys(after_doc)
                         IF field NOT IN ('userId', 'name', 'createdTimestamp', 'lastModifiedTimestamp')])
           AS unknown_fields
FROM timed
