-- A summary of each profile's current scores.
SELECT profile_id, update_id, count(*) AS attribute_count,
    first(attribute ORDER BY value DESC, attribute) AS top_attribute, max(value) AS top_value
FROM current_scores
GROUP BY ALL
