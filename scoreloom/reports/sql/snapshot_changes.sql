-- How each version's cells differ from those of the version before.
WITH cells AS (
    SELECT profile_id, update_id, attribute, avg(value) AS value FROM named_scores GROUP BY ALL
), sizes AS (
    SELECT profile_id, update_id, count(attribute) AS size
    FROM (SELECT DISTINCT profile_id, update_id FROM profile_scores)
    LEFT JOIN cells USING (profile_id, update_id)
    GROUP BY ALL
), steps AS (
    SELECT *, lag(update_id) OVER history AS previous_update_id,
        lag(size) OVER history AS size_before
    FROM sizes
    WINDOW history AS (PARTITION BY profile_id ORDER BY update_id)
)
SELECT profile_id, update_id, previous_update_id,
    size - count(earlier) AS added, size_before - count(earlier) AS removed,
    count(*) FILTER (abs(value - earlier) > 1e-9) AS changed,
    count(*) FILTER (abs(value - earlier) <= 1e-9) AS unchanged
FROM steps
LEFT JOIN cells USING (profile_id, update_id)
LEFT JOIN cells AS c (profile_id, previous_update_id, attribute, earlier)
    USING (profile_id, previous_update_id, attribute)
WHERE previous_update_id IS NOT NULL
GROUP BY profile_id, update_id, previous_update_id, size, size_before
