-- The users whose best score for each kept code reaches each threshold.
SELECT code, threshold, count(best) AS scored_users, count(*) FILTER (best >= threshold) AS users
FROM (
    SELECT code, unnest([0.01, 0.05, 0.1, 0.2, 0.3, 0.5, 0.75]::DOUBLE[]) AS threshold
    FROM kept_codes
)
LEFT JOIN (SELECT code, max(value) AS best FROM interest_cells GROUP BY code, user_id) USING (code)
GROUP BY ALL
