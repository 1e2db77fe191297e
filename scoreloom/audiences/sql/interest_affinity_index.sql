-- How often each group holds each interest, against all users who have both kinds of label.
WITH facts AS (
    SELECT *
    FROM user_demographics
    JOIN user_interests USING (user_id)
    WHERE subcategory IS NOT NULL
), group_sizes AS (
    SELECT category, subcategory, count(DISTINCT user_id) AS group_users FROM facts GROUP BY ALL
), interest_sizes AS (
    SELECT interest, count(DISTINCT user_id) AS interest_users FROM facts GROUP BY ALL
)
SELECT *,
    100 * (both_users / group_users)
        / (interest_users / (SELECT count(DISTINCT user_id) FROM facts)) AS affinity
FROM (SELECT category, subcategory, interest, count(*) AS both_users FROM facts GROUP BY ALL)
JOIN group_sizes USING (category, subcategory)
JOIN interest_sizes USING (interest)
