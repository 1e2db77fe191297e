-- The runs of equal votes of each profile on each brand.
WITH runs AS (
    SELECT *,
        row_number() OVER (PARTITION BY profile_id, brand_id ORDER BY update_id)
            - row_number() OVER (PARTITION BY profile_id, brand_id, vote ORDER BY update_id) AS run
    FROM vote_events
)
SELECT profile_id, brand_id, min(update_id) AS valid_from,
    lead(min(update_id)) OVER (PARTITION BY profile_id, brand_id ORDER BY min(update_id))
        AS valid_to,
    vote, count(*) AS event_count
FROM runs
GROUP BY profile_id, brand_id, vote, run
