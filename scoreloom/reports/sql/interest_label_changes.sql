-- What a refresh would do to the holders of each interest label.
WITH in_files AS (
    SELECT user_id
    FROM extract_records
    JOIN absent_codes USING (file_name)
    WHERE absent = 0 AND user_id IS NOT NULL
), fates AS (
    SELECT *, 'gained' AS fate FROM (FROM new_interest_labels EXCEPT FROM user_categories)
    UNION ALL
    SELECT *, 'confirmed' FROM (FROM new_interest_labels INTERSECT FROM user_categories)
    UNION ALL
    SELECT *,
        CASE
            WHEN user_id IN (SELECT user_id FROM new_interest_labels) THEN 'lost'
            WHEN user_id IN (SELECT user_id FROM in_files) THEN 'stale'
            ELSE 'untouched'
        END
    FROM (FROM user_categories EXCEPT FROM new_interest_labels)
)
SELECT category, subcategory,
    count(*) FILTER (fate = 'gained') AS gained,
    count(*) FILTER (fate = 'confirmed') AS confirmed,
    count(*) FILTER (fate = 'lost') AS lost,
    count(*) FILTER (fate = 'stale') AS stale,
    count(*) FILTER (fate = 'untouched') AS untouched
FROM fates
GROUP BY ALL
