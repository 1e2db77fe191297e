-- The profile that spoke for each key on each day, and the one before it.
WITH owners AS (
    SELECT cohort, foreign_key, min(profile_id) AS profile_id, update_id, creation,
        count(DISTINCT profile_id) AS winners
    FROM daily_key_sets
    GROUP BY ALL
), paired AS (
    SELECT cohort, foreign_key, count(DISTINCT profile_id) AS candidates
    FROM daily_pairs
    GROUP BY ALL
)
SELECT *, lag(cohort) OVER over_days AS previous_cohort,
    lag(profile_id) OVER over_days AS previous_profile_id,
    coalesce(lag(profile_id) OVER over_days <> profile_id, false) AS handed_over
FROM owners
JOIN paired USING (cohort, foreign_key)
WINDOW over_days AS (PARTITION BY foreign_key ORDER BY cohort)
