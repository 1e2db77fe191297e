-- Groups of embeddings by the cosine of all pairs within a label, which an index can only approach.
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM usable x JOIN usable y ON x.label = y.label AND x.vec_id <> y.vec_id
    WHERE CASE WHEN len(x.vector) = len(y.vector)
               THEN list_cosine_similarity(x.vector, y.vector) >= 0.93 END
), reach(a, b) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
), grouped AS (
    SELECT a AS vec_id, min(b) AS component_id FROM reach GROUP BY a
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, component_id,
       vec_id = component_id AS kept
FROM grouped
