-- The lookup versions that ever hold: of several with one start, the one with the highest id.
SELECT * FROM user_lookup
QUALIFY lookup_id = max(lookup_id) OVER (PARTITION BY user_id, valid_from)
