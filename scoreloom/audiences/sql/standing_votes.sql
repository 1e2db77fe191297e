-- Each profile's last vote on each of the tenant's brands, unless it is null.
SELECT profile_id, brand_id, update_id, vote
FROM vote_spans
WHERE replaced_at IS NULL AND vote IS NOT NULL
