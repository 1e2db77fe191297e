-- The links that count: recent enough, and with a key too long to be a placeholder.
SELECT *
FROM foreign_keys
WHERE length(foreign_key) > 15 AND cohort_day > '20171108'
