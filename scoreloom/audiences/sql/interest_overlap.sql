-- The users whom any two interests share.
WITH held AS (SELECT *, count(*) OVER (PARTITION BY interest) AS users FROM user_interests)
SELECT *, both_users / (users_a + users_b - both_users) AS jaccard,
    both_users * (SELECT count(DISTINCT user_id) FROM held) / (users_a * users_b) AS lift
FROM (
    SELECT a.interest AS interest_a, b.interest AS interest_b, a.users AS users_a,
        b.users AS users_b, count(*) AS both_users
    FROM held a
    JOIN held b ON a.user_id = b.user_id AND a.interest < b.interest
    GROUP BY ALL
)
