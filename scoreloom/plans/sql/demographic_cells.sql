-- The users' demographic cells with their labels.
SELECT *
FROM read_extract_cells
JOIN code_dictionary USING (code)
WHERE user_id IS NOT NULL AND code LIKE 'D%' AND category IS NOT NULL
