-- The manifest: a line for each extract, and a last one for the header file.
SELECT entry_name, entry_count, entry_name || ';' || entry_count AS line, is_last,
    'EXTRACT_20240115_000000_001.txt' AS manifest_name
FROM (
    SELECT enc_name AS entry_name, users + 1 AS entry_count, false AS is_last FROM file_counts
    UNION ALL
    SELECT 'EXTRACT_PROFILE_HEADER_' || min(name_start) || '_' || max(name_end) || '.enc',
        1399, true
    FROM extract_files
    HAVING count(*) > 0
)
