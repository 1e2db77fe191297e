-- The rows that the shard files hold together, each with its number of filled cells.
SELECT foreign_key, profile_id, created, last_update, count(value) AS filled_cells
FROM profile_extract
GROUP BY ALL
