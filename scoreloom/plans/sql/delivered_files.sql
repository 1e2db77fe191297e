-- The files in the outbox after a delivery.
SELECT entry_name AS file_name, if(is_last, 'header', 'data') AS kind, records + 1 AS line_count,
    entry_count AS manifest_count
FROM repair_and_manifest
LEFT JOIN file_counts ON enc_name = entry_name
UNION ALL
SELECT manifest_name, 'manifest', count(*), NULL FROM repair_and_manifest GROUP BY manifest_name
