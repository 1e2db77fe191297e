-- Each attribute's population stability index between the day and the week before.
WITH binned AS (
    SELECT attribute, cohort = '20240115' AS is_day, greatest(0, least(9, floor(10 * value))) AS bin
    FROM named_scores
    WHERE cohort BETWEEN '20240108' AND '20240115'
), sides AS (
    SELECT attribute, count(*) FILTER (is_day) AS day_rows,
        count(*) FILTER (NOT is_day) AS baseline_rows
    FROM binned
    GROUP BY attribute
), shares AS (
    SELECT attribute, day_rows, baseline_rows,
        (count(*) FILTER (is_day) + 1) / (day_rows + 10) AS p,
        (count(*) FILTER (NOT is_day) + 1) / (baseline_rows + 10) AS q
    FROM (SELECT *, unnest(range(10)) AS bin FROM sides)
    LEFT JOIN binned USING (attribute, bin)
    GROUP BY attribute, day_rows, baseline_rows, bin
)
SELECT attribute, day_rows, baseline_rows,
    CASE WHEN day_rows > 0 AND baseline_rows > 0 THEN sum((p - q) * ln(p / q)) END AS drift
FROM shares
GROUP BY attribute, day_rows, baseline_rows
