-- Each cohort's rows and versions before and after those that no job can pick are removed.
WITH kept AS (
    SELECT profile_id, max(update_id) AS update_id, true AS is_kept
    FROM profile_scores
    WHERE parent_name LIKE 'demographics%'
    GROUP BY cohort, profile_id
    UNION
    SELECT profile_id, max(update_id), true FROM profile_scores GROUP BY profile_id
)
SELECT cohort, count(*) AS rows_before, count(is_kept) AS rows_after,
    count(DISTINCT (profile_id, update_id)) AS versions_before,
    count(DISTINCT (profile_id, update_id)) FILTER (is_kept) AS versions_after
FROM profile_scores
LEFT JOIN kept USING (profile_id, update_id)
GROUP BY cohort
