SELECT user_id, CASE WHEN op <> 'd' THEN name END AS name, op = 'd' AS deleted, version_ms
FROM (SELECT user_id, name, op, coalesce(event_ms, 0) AS version_ms, seq
      FROM {{changes}} WHERE user_id IS NOT NULL AND op IN ('c', 'u', 'd')
      UNION ALL
      SELECT user_id, name, 'c', epoch_us(last_modified_timestamp) // 1000, NULL FROM enriched_user)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY version_ms DESC, seq DESC NULLS LAST) = 1
