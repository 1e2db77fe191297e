-- Each profile's last vote on each brand, and all its rows on that brand.
SELECT profile_id, brand_id, latest AS update_id, avg(vote) FILTER (v.update_id = latest) AS vote,
    count(*) AS row_count
FROM (
    SELECT *, max(update_id) OVER (PARTITION BY profile_id, brand_id) AS latest FROM brand_votes
) v
GROUP BY profile_id, brand_id, latest
