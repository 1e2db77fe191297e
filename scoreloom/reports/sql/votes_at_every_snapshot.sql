-- The votes in force at each score version.
SELECT s.profile_id, s.update_id, count(vote) AS brands_voted, count(*) FILTER (vote > 0) AS liked,
    count(*) FILTER (vote < 0) AS disliked, max(v.update_id) AS last_vote_update_id
FROM (SELECT DISTINCT profile_id, update_id FROM profile_scores) s
LEFT JOIN vote_spans v
    ON v.profile_id = s.profile_id
    AND v.update_id <= s.update_id
    AND s.update_id < coalesce(v.replaced_at, 9223372036854775807)
GROUP BY ALL
