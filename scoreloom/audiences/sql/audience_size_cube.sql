-- Distinct users for every subset of age, gender and interest category.
WITH facts AS (
    SELECT user_id, coalesce(age, '(none)') AS a, coalesce(gender, '(none)') AS g,
        coalesce(category, '(none)') AS i
    FROM (SELECT user_id FROM user_demographics UNION SELECT user_id FROM user_categories)
    LEFT JOIN user_strata USING (user_id)
    LEFT JOIN (SELECT * FROM user_categories WHERE category IS NOT NULL) USING (user_id)
)
SELECT grouping(a, g, i)::INTEGER AS rolled_up, coalesce(a, '(all)') AS age,
    coalesce(g, '(all)') AS gender, coalesce(i, '(all)') AS interest_category,
    count(DISTINCT user_id) AS users
FROM facts
GROUP BY CUBE (a, g, i)
HAVING users > 0
