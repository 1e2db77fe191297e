-- A summary of each row in the wide table of the day's and the requested customers.
SELECT foreign_key, profile_id, created, last_update,
    count(value) FILTER (NOT is_vote) AS score_cells,
    sum(value) FILTER (NOT is_vote) AS score_sum,
    count(value) FILTER (is_vote) AS vote_cells,
    count(value) FILTER (is_vote AND value > 0) AS liked_cells
FROM wide_cells
WHERE kind = 'backfill'
GROUP BY ALL
