-- The user table, with its times in UTC.
SELECT user_id, name, enriched_data, make_timestamp(epoch_us(created_timestamp)) AS created_timestamp,
       make_timestamp(epoch_us(last_modified_timestamp)) AS last_modified_timestamp
FROM enriched_user
