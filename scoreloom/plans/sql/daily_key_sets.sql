-- Every cohort's key set: each key's newest profiles, with the age of its oldest.
SELECT cohort, foreign_key, profile_id, min(creation) OVER same_key AS creation, update_id
FROM daily_pairs
WINDOW same_key AS (PARTITION BY cohort, foreign_key)
QUALIFY update_id = max(update_id) OVER same_key
