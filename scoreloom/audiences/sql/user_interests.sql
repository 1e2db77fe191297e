-- Each user's distinct interests.
SELECT DISTINCT user_id, category || coalesce(':' || subcategory, '') AS interest
FROM user_categories
WHERE category IS NOT NULL
