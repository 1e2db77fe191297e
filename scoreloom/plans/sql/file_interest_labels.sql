-- The interest labels that each file gives.
SELECT user_id, category, subcategory, file_name
FROM interest_cells
JOIN code_dictionary USING (code)
WHERE value >= 0.1::DOUBLE
