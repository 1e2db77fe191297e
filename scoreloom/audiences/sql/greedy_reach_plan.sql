-- Ten interests, each adding the most users whom the earlier ones did not reach.
WITH RECURSIVE baskets AS (
    SELECT list(interest) AS interests FROM user_interests GROUP BY user_id
), picks AS (
    SELECT []::VARCHAR[] AS chosen, 0::BIGINT AS new_users, 0::BIGINT AS reached_users
    UNION ALL
    SELECT list_append(chosen, interest), count(*), reached_users + count(*)
    FROM (
        SELECT chosen, reached_users, unnest(interests) AS interest
        FROM picks
        JOIN baskets ON NOT list_has_any(interests, chosen)
        WHERE len(chosen) < 10
    )
    GROUP BY chosen, reached_users, interest
    QUALIFY row_number() OVER (ORDER BY count(*) DESC, interest) = 1
)
SELECT len(chosen)::INTEGER AS round_no, chosen[-1] AS interest, new_users, reached_users,
    reached_users / (SELECT count(*) FROM baskets) AS reached_share
FROM picks
WHERE len(chosen) > 0
