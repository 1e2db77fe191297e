-- The time range in each extract's name beside that of its records.
WITH stamped AS (
    SELECT file_name, line_no,
        CASE WHEN regexp_full_match(last_update, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN regexp_replace(last_update, '\D', '', 'g')
        END AS stamp
    FROM extract_records
)
SELECT *, coalesce(data_start = name_start AND data_end = name_end, false) AS agrees
FROM (
    SELECT file_name, name_start, name_end,
        left(min(stamp), 8) || '000000' AS data_start, max(stamp) AS data_end,
        count(line_no) - count(stamp) AS undated,
        count(*) FILTER (stamp < name_start OR stamp > name_end) AS outside
    FROM extract_files
    LEFT JOIN stamped USING (file_name)
    GROUP BY ALL
)
