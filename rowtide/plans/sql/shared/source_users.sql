-- The newest loadable version of each user in the dump; unknown times are null.
SELECT user_id, name, nullif(created_ms, 0) AS created, nullif(modified_ms, 0) AS modified
FROM legacy_users
WHERE length(user_id) <= 64 AND length(name) <= 255
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY coalesce(modified_ms, 0) DESC, coalesce(created_ms, 0) DESC, name DESC) = 1
