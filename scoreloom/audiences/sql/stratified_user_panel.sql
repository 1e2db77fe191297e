-- The tenth of each stratum whose ids have the lowest digests.
SELECT user_id, age, gender, count(*) OVER stratum AS stratum_users,
    count(*) OVER stratum / ceil(count(*) OVER stratum / 10) AS weight
FROM (
    SELECT user_id, coalesce(age, '(none)') AS age, coalesce(gender, '(none)') AS gender
    FROM user_strata
)
WINDOW stratum AS (PARTITION BY age, gender)
QUALIFY row_number() OVER (stratum ORDER BY sha256(user_id)) <= ceil(stratum_users / 10)
