-- Each user's labels from the newest file that gives them any.
SELECT user_id, category, subcategory
FROM file_interest_labels
JOIN extract_files USING (file_name)
QUALIFY rank() OVER (PARTITION BY user_id ORDER BY name_end DESC, file_name DESC) = 1
