-- Fill rate and value range of each score and vote column of the day's wide table.
SELECT column_no, column_name, count(value) AS filled,
    count(value) / (SELECT nullif(count(*), 0) FROM exported_rows) AS fill_rate,
    count(*) FILTER (value > 0) AS positive,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM extract_columns
LEFT JOIN profile_extract USING (column_no)
WHERE column_no > 4
GROUP BY column_no, column_name
