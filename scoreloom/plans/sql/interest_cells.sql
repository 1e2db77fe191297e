-- The users' cells of kept codes, in the files that have all kept codes.
SELECT *
FROM read_extract_cells
JOIN absent_codes USING (file_name)
JOIN kept_codes USING (code)
WHERE user_id IS NOT NULL AND absent = 0
