-- The names that are produced but not listed, or listed but never produced.
WITH produced AS (
    SELECT attribute AS column_name, profile_id, update_id FROM usable_scores
    UNION ALL
    SELECT column_name, profile_id, update_id
    FROM brand_votes
    JOIN tenant_brands USING (brand_id)
    WHERE vote IS NOT NULL AND column_name IS NOT NULL
), listed AS (
    SELECT column_name FROM extract_columns WHERE column_no > 4
)
SELECT column_name, 'unlisted' AS status, count(*) AS row_count,
    count(DISTINCT profile_id) AS profile_count, min(update_id) AS first_update_id
FROM produced
ANTI JOIN listed USING (column_name)
GROUP BY column_name
UNION ALL
SELECT column_name, 'unfilled', 0, 0, NULL FROM listed ANTI JOIN produced USING (column_name)
