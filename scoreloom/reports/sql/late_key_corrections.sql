-- The keys whose version by day of storage differs from their version by day of origin.
SELECT *,
    CASE
        WHEN stored_update_id IS NULL THEN 'missed'
        WHEN true_update_id IS NULL THEN 'other_day'
        ELSE 'other_version'
    END AS status
FROM (
    SELECT foreign_key,
        max(update_id) FILTER (cohort = '20240115') AS stored_update_id,
        max(update_id) FILTER (epoch_ms(update_id)::DATE = DATE '2024-01-15') AS true_update_id
    FROM linked_changes
    GROUP BY foreign_key
)
WHERE stored_update_id IS DISTINCT FROM true_update_id
