-- Each cohort's distinct score rows.
SELECT cohort, count(*) AS row_count, count(DISTINCT profile_id) AS profile_count,
    count(DISTINCT (profile_id, update_id)) AS version_count,
    count(*) FILTER (strftime(epoch_ms(update_id), '%Y%m%d') < cohort) AS late_rows
FROM (SELECT DISTINCT * FROM profile_scores)
GROUP BY cohort
