-- The correlation of each demographic with each topic score, over the profiles that have both.
SELECT d.attribute AS demographic, t.attribute AS topic, count(*) AS profile_count,
    CASE WHEN min(d.value) < max(d.value) AND min(t.value) < max(t.value)
        THEN corr(d.value, t.value)
    END AS correlation
FROM current_scores d
JOIN current_scores t USING (profile_id)
WHERE d.attribute LIKE 'demographics:%' AND t.attribute LIKE 'tags:%'
GROUP BY ALL
HAVING count(*) >= 3
