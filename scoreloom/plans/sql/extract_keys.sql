-- The key sets that extracts are built from; the kind is a cohort or 'backfill'.
SELECT cohort AS kind, * EXCLUDE (cohort)
FROM daily_key_sets
WHERE cohort BETWEEN '20240113' AND '20240115'
UNION ALL
SELECT 'backfill', * EXCLUDE (requested) FROM backfill_keys
