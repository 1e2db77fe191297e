-- The votes in force at the snapshots of the day's key set.
SELECT * EXCLUDE (kind) FROM extract_votes WHERE kind = '20240115'
