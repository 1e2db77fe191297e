-- The interests table after the labelled users' rows are replaced.
SELECT * FROM new_interest_labels
UNION ALL
SELECT * FROM user_categories ANTI JOIN new_interest_labels USING (user_id)
