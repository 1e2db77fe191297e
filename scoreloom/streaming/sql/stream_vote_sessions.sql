-- Each profile's runs of votes that are at most 30 minutes apart.
WITH gaps AS (
    SELECT *, update_id - lag(update_id) OVER (PARTITION BY profile_id ORDER BY update_id) AS gap
    FROM brand_votes
), numbered AS (
    SELECT *,
        count(*) FILTER (gap > 1800000) OVER (PARTITION BY profile_id ORDER BY update_id) AS run
    FROM gaps
)
SELECT profile_id, min(update_id) AS first_update_id, max(update_id) AS last_update_id,
    count(*) AS vote_rows, count(*) FILTER (vote > 0) AS likes,
    count(DISTINCT brand_id) AS brand_count
FROM numbered
GROUP BY profile_id, run
