-- Each user's most recent record.
SELECT user_id, file_name, line_no, last_update, filled_cells,
    count(*) OVER (PARTITION BY user_id) AS records,
    count(DISTINCT file_name) OVER (PARTITION BY user_id) AS files
FROM record_summaries
JOIN extract_files USING (file_name)
WHERE user_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id
    ORDER BY last_update DESC NULLS LAST, name_end DESC, file_name DESC, line_no DESC
)
