-- Each winning label's score beside those of its rivals in the same file.
SELECT user_id, category, subcategory, file_name, value AS top_value,
    count(*) FILTER (score = value) AS tied,
    max(score) FILTER (rival IS DISTINCT FROM subcategory) AS runner_up_value
FROM demographic_winners
JOIN (
    SELECT user_id, category, file_name, subcategory AS rival, max(value) AS score
    FROM demographic_cells
    GROUP BY ALL
) USING (user_id, category, file_name)
GROUP BY ALL
