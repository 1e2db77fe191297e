-- Each extract's records and distinct users, a missing user counting once.
SELECT file_name, replace(file_name, '.csv', '.enc') AS enc_name, count(line_no) AS records,
    count(DISTINCT coalesce(user_id, '')) FILTER (line_no IS NOT NULL) AS users
FROM extract_files
LEFT JOIN extract_records USING (file_name)
GROUP BY ALL
