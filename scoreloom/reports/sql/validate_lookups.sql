-- What the keep list, the dictionary and the files each know of every code.
WITH known AS (
    SELECT code FROM keep_list
    UNION SELECT code FROM code_dictionary
    UNION SELECT code FROM drop_empty_columns
)
SELECT *,
    CASE
        WHEN files = 0 THEN 'not_in_files'
        WHEN NOT kept AND code NOT LIKE 'D%' THEN 'ignored'
        WHEN dictionary_rows = 0 THEN 'unmapped'
        WHEN labels > 1 THEN 'many_labels'
        WHEN dictionary_rows > 1 THEN 'repeated'
        ELSE 'ok'
    END AS status
FROM (
    SELECT code, code IN (SELECT code FROM kept_codes) AS kept,
        (SELECT count(*) FROM code_dictionary WHERE code = k.code) AS dictionary_rows,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM code_dictionary) WHERE code = k.code)
            AS labels,
        (SELECT count(*) FROM drop_empty_columns WHERE code = k.code) AS files,
        (SELECT count(*) FROM read_extract_cells WHERE code = k.code) AS cells
    FROM known k
    WHERE code IS NOT NULL
)
