-- Each file's lines, and each extract's records and faults.
WITH repeated AS (
    SELECT file_name FROM extract_records
    WHERE user_id IS NOT NULL
    GROUP BY file_name, user_id
    HAVING count(*) > 1
), junk AS (
    SELECT file_name FROM code_fields WHERE value IS NULL AND text NOT IN ('', 'NA', 'NaN')
), faults AS (
    SELECT file_name, records, absent,
        (SELECT count(*) - count(user_id) FROM extract_records WHERE file_name = f.file_name)
            AS unnamed,
        (SELECT count(*) FROM repeated WHERE file_name = f.file_name) AS repeated_users,
        (SELECT count(*) FROM junk WHERE file_name = f.file_name) AS junk_cells
    FROM file_counts f
    JOIN absent_codes USING (file_name)
)
SELECT file_name, records IS NOT NULL AS is_extract, count(*) AS line_count, records,
    count(*) FILTER (line_no > 1) - records AS bad_lines,
    unnamed AS null_users, repeated_users, junk_cells, absent AS absent_kept_codes
FROM extract_lines
LEFT JOIN faults USING (file_name)
GROUP BY file_name, records, unnamed, repeated_users, junk_cells, absent
