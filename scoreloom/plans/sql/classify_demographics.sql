-- The demographics table after the upsert.
SELECT user_id, category, subcategory FROM demographic_outcomes
