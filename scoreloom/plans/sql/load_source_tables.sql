-- How many rows of each source table are loaded, and how many are quarantined for what reason.
WITH all_rows AS (
    SELECT 'profiles' AS table_name, t::JSON AS content, profile_id, NULL::BIGINT AS brand_id,
        creation IS NULL OR application IS NULL AS has_null
    FROM profiles t
    UNION ALL
    SELECT 'profile_scores', t::JSON, profile_id, NULL,
        parent_name IS NULL OR name IS NULL OR value IS NULL
    FROM profile_scores t
    UNION ALL
    SELECT 'foreign_keys', t::JSON, profile_id, NULL, foreign_key IS NULL OR cohort_day IS NULL
    FROM foreign_keys t
    UNION ALL
    SELECT 'brand_votes', t::JSON, profile_id, brand_id, vote IS NULL FROM brand_votes t
    UNION ALL
    SELECT 'brands', t::JSON, NULL, brand_id, name IS NULL OR application IS NULL FROM brands t
)
SELECT table_name, status, count(*) AS row_count
FROM (
    SELECT table_name,
        CASE
            WHEN has_null THEN 'null_field'
            WHEN profile_id IS NOT NULL AND profile_id NOT IN (SELECT profile_id FROM profiles)
                THEN 'unknown_profile'
            WHEN brand_id IS NOT NULL AND brand_id NOT IN (SELECT brand_id FROM brands)
                THEN 'unknown_brand'
            WHEN row_number() OVER (PARTITION BY table_name, content) > 1 THEN 'repeat'
            ELSE 'loaded'
        END AS status
    FROM all_rows
)
GROUP BY ALL
