-- The filled cells of the day's wide table.
SELECT foreign_key, profile_id, created, last_update, column_no, value
FROM wide_cells
WHERE kind = '20240115'
