-- For each day, how soon its vote moments were followed by a score version.
WITH lags AS (
    SELECT v.update_id, min(s.update_id - v.update_id) AS lag
    FROM (SELECT DISTINCT profile_id, update_id FROM brand_votes) v
    LEFT JOIN (SELECT DISTINCT profile_id, update_id FROM profile_scores) s
        ON s.profile_id = v.profile_id AND s.update_id BETWEEN v.update_id AND v.update_id + 600000
    GROUP BY v.profile_id, v.update_id
)
SELECT epoch_ms(update_id)::DATE AS day, count(*) AS moments, count(lag) AS answered,
    avg(lag) AS mean_lag_ms, max(lag) AS max_lag_ms
FROM lags
GROUP BY ALL
