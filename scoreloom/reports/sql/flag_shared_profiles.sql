-- Each profile's measures of shared use, and how many of them reach their limit.
WITH measures AS (
    SELECT profile_id, count(DISTINCT update_id) AS day_versions
    FROM profile_scores
    GROUP BY profile_id, epoch_ms(update_id)::DATE
    UNION ALL BY NAME
    SELECT profile_id, 2 * max(wins) <= sum(wins) AS is_unsettled
    FROM (
        SELECT profile_id, category, subcategory, count(*) AS wins FROM version_labels GROUP BY ALL
    )
    GROUP BY profile_id, category
    UNION ALL BY NAME
    SELECT profile_id, bool_or(vote > 0) AND bool_or(vote < 0) AS is_contested
    FROM brand_votes
    GROUP BY profile_id, brand_id
    UNION ALL BY NAME
    SELECT profile_id, foreign_key FROM valid_links
)
SELECT *,
    (busiest_day_versions >= 20)::INTEGER + (unsettled_categories >= 4)::INTEGER
        + (contested_brands >= 20)::INTEGER + (customer_keys >= 4)::INTEGER AS signs,
    signs >= 2 AS is_shared
FROM (
    SELECT profile_id, coalesce(max(day_versions), 0) AS busiest_day_versions,
        count(*) FILTER (is_unsettled) AS unsettled_categories,
        count(*) FILTER (is_contested) AS contested_brands,
        count(DISTINCT foreign_key) AS customer_keys
    FROM measures
    GROUP BY profile_id
)
