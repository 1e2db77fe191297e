-- The five topics on which each profile ranks highest among all profiles.
SELECT profile_id,
    row_number() OVER (
        PARTITION BY profile_id ORDER BY percentile DESC, value DESC, attribute
    )::INTEGER AS place,
    attribute, value, percentile
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY attribute ORDER BY value) AS percentile
    FROM current_scores
    WHERE attribute LIKE 'tags:%'
)
WHERE value >= 0.1::DOUBLE
QUALIFY place <= 5
