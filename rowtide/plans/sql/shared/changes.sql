-- Each decoded change once, with the fields of the image that counts.
SELECT *, image.user_id AS user_id, image.name AS name, image.created_ms AS created_ms,
       image.modified_ms AS modified_ms, 'ENRICHED-' || image.user_id AS enriched_data
FROM (SELECT DISTINCT *, CASE WHEN after_image IS NULL THEN before_image ELSE after_image END AS image
      FROM user_changes)
