-- Each version with demographics, once for each cohort and valid link of the tenant's profile.
SELECT cohort, foreign_key, profile_id, creation, update_id, link_no
FROM (
    SELECT DISTINCT cohort, profile_id, update_id
    FROM profile_scores
    WHERE parent_name LIKE 'demographics%'
)
JOIN profiles USING (profile_id)
JOIN (SELECT *, row_number() OVER () AS link_no FROM valid_links) USING (profile_id)
WHERE application = 'main'
