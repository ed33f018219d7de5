SELECT * FROM user_lookup
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY valid_from DESC, lookup_id DESC) = 1
