-- For each brand, the ten whose fans overlap most with its own.
WITH fans AS (
    SELECT *, count(*) OVER (PARTITION BY brand_id) AS size FROM standing_votes WHERE vote > 0
), pairs AS (
    SELECT a.brand_id, b.brand_id AS other_brand_id, count(*) AS shared_fans,
        count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM fans a
    JOIN fans b ON a.profile_id = b.profile_id AND a.brand_id <> b.brand_id
    GROUP BY a.brand_id, b.brand_id, a.size, b.size
)
SELECT brand_id,
    row_number() OVER (
        PARTITION BY brand_id ORDER BY jaccard DESC, other_brand_id
    )::INTEGER AS place,
    other_brand_id, shared_fans, jaccard
FROM pairs
QUALIFY place <= 10
