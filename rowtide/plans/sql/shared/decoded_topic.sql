WITH messages AS (SELECT DISTINCT * FROM change_topic)
SELECT * FROM {{decoded}}
