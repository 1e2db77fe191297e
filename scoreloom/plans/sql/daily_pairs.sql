-- For each cohort and link, the profile's last version of that day.
SELECT cohort, foreign_key, profile_id, creation, max(update_id) AS update_id
FROM linked_changes
GROUP BY cohort, foreign_key, profile_id, creation, link_no
