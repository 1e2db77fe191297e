-- The key set of the day before the run.
SELECT foreign_key, profile_id, creation, update_id FROM daily_key_sets WHERE cohort = '20240115'
