-- The demographics table after the upsert, with what happened to each row.
SELECT user_id, category,
    if(winner.file_name IS NULL, stored.subcategory, winner.subcategory) AS subcategory,
    CASE
        WHEN stored.user_id IS NULL THEN 'inserted'
        WHEN winner.file_name IS NULL THEN 'unchanged'
        WHEN winner.subcategory IS DISTINCT FROM stored.subcategory THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM user_demographics AS stored
FULL JOIN demographic_winners AS winner USING (user_id, category)
