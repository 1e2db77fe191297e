-- The runs of equal labels of each profile in each category.
WITH runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY profile_id, category ORDER BY update_id)
            - row_number() OVER (PARTITION BY profile_id, category, subcategory ORDER BY update_id)
            AS run
    FROM version_labels
)
SELECT profile_id, category, min(update_id) AS valid_from,
    lead(min(update_id)) OVER (PARTITION BY profile_id, category ORDER BY min(update_id))
        AS valid_to,
    subcategory, count(*) AS versions
FROM runs
GROUP BY profile_id, category, subcategory, run
