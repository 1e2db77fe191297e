-- All rows of both reporting tables after a refresh.
SELECT 'user_demographics' AS table_name, * FROM classify_demographics
UNION ALL
SELECT 'user_categories', * FROM classify_interests
