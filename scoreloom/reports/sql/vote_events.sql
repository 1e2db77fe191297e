-- One mean vote for each profile, brand and time.
SELECT profile_id, brand_id, update_id, avg(vote) AS vote FROM brand_votes GROUP BY ALL
