-- The tenant's brands, each once, with the extract column that holds their votes.
SELECT DISTINCT brand_id, 'votes:' || lower(name) AS column_name
FROM brands
WHERE application = 'main'
