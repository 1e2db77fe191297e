-- Each user's rows left and deleted once the users without a link are purged.
SELECT user_id, linked,
    count(*) FILTER (linked AND is_demographic) AS demographic_rows,
    count(*) FILTER (linked AND NOT is_demographic) AS interest_rows,
    count(*) FILTER (NOT linked) AS deleted_rows
FROM (
    SELECT *, user_id IN (SELECT foreign_key FROM tenant_links) AS linked
    FROM (
        SELECT user_id, true AS is_demographic FROM user_demographics
        UNION ALL
        SELECT user_id, false FROM user_categories
    )
)
GROUP BY ALL
