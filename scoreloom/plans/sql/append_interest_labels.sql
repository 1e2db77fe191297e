-- Each label's rows in the history after every accepted file is appended.
SELECT user_id, category, subcategory, count(*) - count(file_name) AS old_rows,
    count(file_name) AS new_rows, count(DISTINCT file_name) AS files
FROM (SELECT * FROM file_interest_labels UNION ALL BY NAME SELECT * FROM user_categories)
GROUP BY ALL
