-- The frequent sets of categories, each grown from a smaller one by a category that sorts last.
WITH RECURSIVE held AS (
    SELECT DISTINCT user_id, category FROM user_categories WHERE category IS NOT NULL
), base AS (
    SELECT count(DISTINCT user_id) AS n FROM held
), singles AS (
    SELECT *, count(*) OVER (PARTITION BY category) / (SELECT n FROM base) AS own_support FROM held
), holders AS (
    SELECT DISTINCT user_id, []::VARCHAR[] AS members, 1::DOUBLE AS by_chance FROM held
    UNION ALL
    SELECT user_id, list_append(members, category), by_chance * own_support
    FROM holders
    JOIN singles USING (user_id)
    WHERE len(members) = 0 OR category > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, category) >= (SELECT greatest(5, n / 50) FROM base)
)
SELECT array_to_string(members, ' | ') AS categories, len(members)::INTEGER AS set_size,
    count(*) AS users, count(*) / (SELECT n FROM base) AS support,
    count(*) / (SELECT n FROM base) / max(by_chance) AS lift
FROM holders
WHERE len(members) > 0
GROUP BY members
