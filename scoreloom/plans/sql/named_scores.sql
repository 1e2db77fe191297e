-- The score rows that have a full name and a value.
SELECT *, parent_name || ':' || name AS attribute
FROM profile_scores
WHERE parent_name IS NOT NULL AND name IS NOT NULL AND value IS NOT NULL
