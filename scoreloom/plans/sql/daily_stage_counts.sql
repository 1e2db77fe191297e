-- What each stage of the daily run leaves behind.
SELECT 1 AS stage_no, 'keys' AS stage, count(*) AS items FROM changed_keys
UNION ALL
SELECT 2, 'extract', count(*) FROM exported_rows
UNION ALL
SELECT 3, 'export', if(count(*) = 0, 0, greatest(1, (count(*) + 10000) // 20000)) FROM exported_rows
UNION ALL
SELECT 4, 'repair', count(*) FROM extract_records
UNION ALL
SELECT 5, 'manifest', coalesce(sum(entry_count), 0)::BIGINT FROM repair_and_manifest
UNION ALL
SELECT 6, 'publish', count(*) FROM delivered_files
