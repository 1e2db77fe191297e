-- The valid links of the tenant's profiles.
SELECT foreign_key, profile_id, cohort_day, creation
FROM valid_links
JOIN profiles USING (profile_id)
WHERE application = 'main'
