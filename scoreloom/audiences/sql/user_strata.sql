-- Each user's age and gender labels, null where they have none.
SELECT user_id, max(subcategory) FILTER (category = 'age') AS age,
    max(subcategory) FILTER (category = 'gender') AS gender
FROM user_demographics
GROUP BY user_id
