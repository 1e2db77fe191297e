-- Each version's top-scoring name in each demographic category.
SELECT profile_id, update_id, parent_name[14:] AS category,
    first(name ORDER BY value DESC, name) AS subcategory
FROM named_scores
WHERE parent_name LIKE 'demographics:%'
GROUP BY ALL
