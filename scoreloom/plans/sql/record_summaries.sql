-- Each record with its number of values and its highest one.
SELECT file_name, line_no, r.user_id, created, last_update, count(value) AS filled_cells,
    first(code ORDER BY value DESC, code) FILTER (value IS NOT NULL) AS top_code,
    max(value) AS top_value
FROM extract_records r
LEFT JOIN code_fields USING (file_name, line_no)
GROUP BY ALL
