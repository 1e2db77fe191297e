-- The lines of the extracts as lists of fields; null where a quote is left open.
SELECT file_name, line_no,
    CASE WHEN length(regexp_replace(line, '[^"]+', '', 'g')) % 2 = 0 THEN
        list_transform(
            regexp_extract_all(line || ';', '((?:[^";]|"[^"]*")*); *', 1),
            lambda field: replace(regexp_replace(field, '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"')
        )
    END AS fields
FROM extract_lines
SEMI JOIN extract_files USING (file_name)
