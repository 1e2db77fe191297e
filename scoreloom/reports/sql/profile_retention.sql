-- The profiles of each tenant and creation week that are active in each later week.
WITH intake AS (
    SELECT *, count(*) OVER (PARTITION BY application, created_week) AS created
    FROM (
        SELECT profile_id, application, date_trunc('week', epoch_ms(creation))::DATE AS created_week
        FROM profiles
        WHERE creation IS NOT NULL
    )
), activity AS (
    SELECT profile_id, date_trunc('week', epoch_ms(update_id))::DATE AS week FROM profile_scores
    UNION
    SELECT profile_id, date_trunc('week', epoch_ms(update_id))::DATE FROM brand_votes
)
SELECT application, created_week, ((week - created_week) // 7)::INTEGER AS weeks_since,
    count(*) AS active, created, count(*) / created AS retention
FROM intake
JOIN activity USING (profile_id)
WHERE week >= created_week
GROUP BY application, created_week, week, created
