-- Every field of every record, with its column's name and place.
SELECT file_name, line_no, unnest(header) AS name, unnest(fields) AS text,
    generate_subscripts(header, 1) AS column_no
FROM split_lines
JOIN extract_headers USING (file_name)
WHERE line_no > 1
    AND len(fields) = len(header)
    AND list_contains(header, 'USER_ID')
    AND list_unique(header) = len(header)
