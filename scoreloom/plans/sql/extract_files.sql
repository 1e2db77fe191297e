-- The coded extracts among the archived files, with the stamps in their names.
SELECT DISTINCT file_name, file_name[9:22] AS name_start, file_name[24:37] AS name_end
FROM extract_lines
WHERE regexp_full_match(file_name, 'EXTRACT_\d{14}_\d{14}.*\.csv')
