-- The votes in force on each brand at the end of each day.
WITH brand_days AS (
    SELECT brand_id, day, epoch_ms(day + INTERVAL 1 DAY) AS midnight
    FROM (SELECT brand_id, DATE '2024-01-01' + unnest(range(21))::INTEGER AS day FROM tenant_brands)
)
SELECT d.brand_id, day, count(*) FILTER (vote > 0) AS likes, count(*) FILTER (vote = 0) AS neutrals,
    count(*) FILTER (vote < 0) AS dislikes,
    (
        SELECT count(*)
        FROM vote_spans
        WHERE is_first AND brand_id = d.brand_id AND epoch_ms(update_id)::DATE = d.day
    ) AS new_voters
FROM brand_days d
LEFT JOIN vote_spans v
    ON v.brand_id = d.brand_id
    AND update_id < midnight
    AND midnight <= coalesce(replaced_at, 9223372036854775807)
GROUP BY d.brand_id, day
