-- The key set of eight days taken as one batch.
SELECT foreign_key, profile_id, min(creation) OVER same_key AS creation, update_id
FROM (
    SELECT foreign_key, profile_id, creation, max(update_id) AS update_id
    FROM linked_changes
    WHERE cohort BETWEEN '20240108' AND '20240115'
    GROUP BY foreign_key, profile_id, creation, link_no
)
WINDOW same_key AS (PARTITION BY foreign_key)
QUALIFY update_id = max(update_id) OVER same_key
