-- The events on the tenant's brands, each with the time of the next one that replaces it.
SELECT *, lead(update_id) OVER ballot AS replaced_at, row_number() OVER ballot = 1 AS is_first
FROM vote_events
SEMI JOIN tenant_brands USING (brand_id)
WINDOW ballot AS (PARTITION BY profile_id, brand_id ORDER BY update_id)
