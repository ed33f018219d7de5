SELECT seq, user_id, verdict AS outcome, enriched_data FROM {{triaged_errors}}
