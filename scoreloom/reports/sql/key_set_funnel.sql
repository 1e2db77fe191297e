-- The distinct profiles left after each rule of each day's extract.
WITH early AS (
    SELECT cohort, count(DISTINCT profile_id) AS active,
        count(DISTINCT profile_id) FILTER (parent_name LIKE 'demographics%') AS changed,
        count(DISTINCT profile_id)
            FILTER (parent_name LIKE 'demographics%' AND application = 'main') AS in_tenant
    FROM profile_scores
    LEFT JOIN profiles USING (profile_id)
    GROUP BY cohort
), with_rows AS (
    SELECT *
    FROM daily_key_sets
    SEMI JOIN usable_scores USING (profile_id, update_id)
    WHERE creation IS NOT NULL
)
SELECT *,
    (SELECT count(DISTINCT profile_id) FROM daily_pairs WHERE cohort = e.cohort) AS linked,
    (SELECT count(DISTINCT profile_id) FROM daily_key_sets WHERE cohort = e.cohort) AS winners,
    (SELECT count(DISTINCT profile_id) FROM with_rows WHERE cohort = e.cohort) AS extracted,
    (SELECT count(DISTINCT foreign_key) FROM daily_key_sets WHERE cohort = e.cohort)
        AS customer_keys
FROM early e
