-- The records' code fields, with a value where the text is wholly a finite number.
SELECT file_name, line_no, user_id, name AS code, column_no::INTEGER AS column_no, text,
    CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE)
    END AS value
FROM record_fields
JOIN extract_records USING (file_name, line_no)
WHERE name NOT IN (
    'USER_ID', 'Created.timestamp', 'Created timestamp', 'Last.Update', 'Last Update'
)
