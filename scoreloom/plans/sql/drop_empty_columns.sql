-- Each code's values in each file, and its place once the empty codes before it are gone.
SELECT file_name, code, filled, filled > 0 AS kept,
    CASE WHEN filled > 0 THEN
        column_no - count(*) FILTER (filled = 0) OVER (PARTITION BY file_name ORDER BY column_no)
    END::INTEGER AS new_column_no
FROM (SELECT file_name, code, column_no, count(value) AS filled FROM code_fields GROUP BY ALL)
