SELECT seq, batch_id, user_id, status FROM {{checked_changes}}
