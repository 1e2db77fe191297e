-- Each user's label in each category: the best in each file, and of those the newest file's.
SELECT user_id, category, subcategory, file_name, value
FROM (
    SELECT *
    FROM demographic_cells
    QUALIFY 1 = row_number() OVER (
        PARTITION BY file_name, user_id, category
        ORDER BY value DESC, column_no, subcategory NULLS LAST
    )
)
JOIN extract_files USING (file_name)
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, category
    ORDER BY name_end DESC, file_name DESC
)
