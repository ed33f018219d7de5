SELECT DISTINCT seq, before_image.user_id AS old_id, after_image.user_id AS new_id
FROM user_changes
WHERE op = 'u' AND old_id <> new_id AND old_id <> '' AND new_id <> ''
