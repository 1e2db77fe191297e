-- The distinct votes on each of the tenant's brands, by hour.
SELECT brand_id, epoch_ms(date_trunc('hour', epoch_ms(update_id))) AS window_start,
    count(*) FILTER (vote > 0) AS likes, count(*) FILTER (vote = 0) AS neutrals,
    count(*) FILTER (vote < 0) AS dislikes, count(*) FILTER (vote IS NULL) AS blanks
FROM (SELECT DISTINCT * FROM brand_votes)
SEMI JOIN tenant_brands USING (brand_id)
GROUP BY ALL
