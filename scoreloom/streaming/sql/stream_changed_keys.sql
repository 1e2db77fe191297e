-- Every day's key set, without repeats.
SELECT DISTINCT * FROM daily_key_sets
