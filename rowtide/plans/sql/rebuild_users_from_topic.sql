SELECT * FROM {{table_after_topic}}
