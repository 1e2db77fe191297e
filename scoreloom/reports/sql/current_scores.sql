-- Each profile's usable scores at its newest version with demographics.
SELECT profile_id, attribute, update_id, round(avg(value), 9) AS value
FROM usable_scores
JOIN (
    SELECT profile_id, max(update_id) AS update_id
    FROM profile_scores
    WHERE parent_name LIKE 'demographics%'
    GROUP BY profile_id
) USING (profile_id, update_id)
GROUP BY ALL
