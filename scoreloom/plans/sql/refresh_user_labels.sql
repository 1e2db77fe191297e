-- Each category's rows and users before and after a refresh.
SELECT table_name, category,
    count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (is_after) AS rows_after,
    count(DISTINCT user_id) FILTER (NOT is_after) AS users_before,
    count(DISTINCT user_id) FILTER (is_after) AS users_after
FROM (
    SELECT *, true AS is_after FROM refreshed_labels
    UNION ALL
    SELECT 'user_demographics', *, false FROM user_demographics
    UNION ALL
    SELECT 'user_categories', *, false FROM user_categories
)
GROUP BY ALL
