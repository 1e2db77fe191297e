-- For each key-set row and brand, the vote rows last cast at or before the snapshot.
SELECT kind, foreign_key, profile_id, brand_id, column_name, v.update_id AS vote_update_id, vote
FROM extract_keys k
JOIN brand_votes v USING (profile_id)
JOIN tenant_brands USING (brand_id)
WHERE v.update_id <= k.update_id
QUALIFY v.update_id = max(v.update_id) OVER (PARTITION BY kind, foreign_key, profile_id, brand_id)
