-- Each demographic group's voters and likers of each brand.
SELECT brand_id, category, subcategory, count(DISTINCT user_id) AS voters,
    count(DISTINCT user_id) FILTER (vote > 0) AS likers, likers / voters AS like_share
FROM standing_votes
JOIN valid_links USING (profile_id)
JOIN user_demographics ON user_id = foreign_key
WHERE subcategory IS NOT NULL
GROUP BY brand_id, category, subcategory
