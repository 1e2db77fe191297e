-- The recently active users of the right age who hold a wanted interest and no unwanted one.
WITH interested AS (
    SELECT user_id, count(DISTINCT category) AS matched_categories
    FROM user_categories
    WHERE category IN ('ball games', 'far places', 'nights out')
    GROUP BY user_id
), active AS (
    SELECT foreign_key AS user_id, count(DISTINCT profile_id) AS active_profiles,
        max(update_id) AS last_update_id
    FROM valid_links
    JOIN profile_scores USING (profile_id)
    WHERE cohort BETWEEN '20240109' AND '20240115'
    GROUP BY foreign_key
)
SELECT *
FROM interested
JOIN active USING (user_id)
WHERE user_id IN (SELECT user_id FROM user_strata WHERE age IN ('24-27', '28-33', '34-41'))
    AND user_id NOT IN (SELECT user_id FROM user_categories WHERE category = 'gossip')
