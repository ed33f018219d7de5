SELECT * FROM {{outcomes_per_batch}}
