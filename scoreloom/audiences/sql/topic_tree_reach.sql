-- The profiles interested in each topic, directly or through a topic below it.
WITH reached AS (
    SELECT profile_id, attribute, value, levels, array_to_string(parts[:levels], ':') AS topic
    FROM (
        SELECT *, string_split(attribute, ':') AS parts,
            generate_subscripts(string_split(attribute, ':'), 1) AS levels
        FROM current_scores
        WHERE attribute LIKE 'tags:%' AND value >= 0.1::DOUBLE
    )
)
SELECT topic, (levels - 1)::INTEGER AS depth, count(*) FILTER (is_direct) AS direct_profiles,
    count(*) AS total_profiles, avg(best) AS mean_best
FROM (
    SELECT topic, levels, profile_id, max(value) AS best, bool_or(attribute = topic) AS is_direct
    FROM reached
    GROUP BY ALL
)
GROUP BY ALL
