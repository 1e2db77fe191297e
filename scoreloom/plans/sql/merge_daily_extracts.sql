-- Each key's wide rows from the last of the merged days on which it had any.
SELECT foreign_key, profile_id, kind AS cohort, last_update,
    count(value) FILTER (NOT is_vote) AS score_cells,
    count(value) FILTER (is_vote) AS vote_cells
FROM wide_cells
WHERE kind IN ('20240113', '20240114', '20240115')
GROUP BY foreign_key, profile_id, kind, last_update
QUALIFY kind = max(kind) OVER (PARTITION BY foreign_key)
