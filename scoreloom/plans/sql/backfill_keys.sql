-- The day's key set together with the requested keys at their very latest versions.
SELECT foreign_key, profile_id, min(creation) OVER same_key AS creation, update_id,
    coalesce(foreign_key IN (SELECT foreign_key FROM backfill_requests), false) AS requested
FROM (
    SELECT foreign_key, profile_id, creation, update_id FROM daily_pairs WHERE cohort = '20240115'
    UNION
    SELECT foreign_key, profile_id, creation, max(update_id)
    FROM foreign_keys
    JOIN profiles USING (profile_id)
    JOIN profile_scores USING (profile_id)
    WHERE foreign_key IN (SELECT foreign_key FROM backfill_requests)
    GROUP BY ALL
)
WINDOW same_key AS (PARTITION BY foreign_key)
QUALIFY update_id = max(update_id) OVER same_key
