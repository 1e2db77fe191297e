-- The users who would move from each old label to each new one.
SELECT *, users / sum(users) OVER (PARTITION BY category, was_stored, old_subcategory) AS share
FROM (
    SELECT category, stored.user_id IS NOT NULL AS was_stored,
        stored.subcategory AS old_subcategory,
        winner.subcategory AS new_subcategory, count(*) AS users
    FROM demographic_winners AS winner
    LEFT JOIN user_demographics AS stored USING (user_id, category)
    GROUP BY ALL
)
