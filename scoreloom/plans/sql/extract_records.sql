-- Each record's user and timestamps, null where they are absent or missing.
SELECT file_name, line_no,
    max(given) FILTER (name = 'USER_ID') AS user_id,
    max(given) FILTER (name IN ('Created.timestamp', 'Created timestamp')) AS created,
    max(given) FILTER (name IN ('Last.Update', 'Last Update')) AS last_update
FROM (SELECT *, if(text IN ('', 'NA', 'NaN'), NULL, text) AS given FROM record_fields)
GROUP BY ALL
