-- Each wide row's filled cells, or one row of nulls if it has none.
WITH wide_rows AS (
    SELECT DISTINCT *
    FROM extract_keys
    SEMI JOIN usable_scores USING (profile_id, update_id)
    WHERE creation IS NOT NULL
), means AS (
    SELECT kind, foreign_key, profile_id, attribute AS column_name, avg(value) AS value
    FROM wide_rows
    JOIN usable_scores USING (profile_id, update_id)
    WHERE attribute NOT LIKE 'votes:%'
    GROUP BY ALL
    UNION ALL
    SELECT kind, foreign_key, wide_rows.profile_id, column_name, avg(vote)
    FROM wide_rows
    JOIN extract_votes USING (kind, foreign_key)
    WHERE vote IS NOT NULL
    GROUP BY ALL
), listed AS (
    SELECT * FROM means JOIN extract_columns USING (column_name) WHERE column_no > 4
)
SELECT kind, foreign_key, profile_id,
    strftime(epoch_ms(creation), '%Y-%m-%d %H:%M:%S') AS created,
    strftime(epoch_ms(update_id), '%Y-%m-%d %H:%M:%S') AS last_update,
    column_no, column_name, column_name LIKE 'votes:%' AS is_vote, value
FROM wide_rows
LEFT JOIN listed USING (kind, foreign_key, profile_id)
