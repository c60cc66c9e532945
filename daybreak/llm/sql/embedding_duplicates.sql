WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x != 0]) > 0
),
links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable AS a
    JOIN usable AS b ON a.label = b.label AND a.vec_id != b.vec_id
    WHERE list_cosine_similarity(a.v, b.v) >= 0.98
),
reachable AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reachable.vec_id, links.other FROM reachable JOIN links ON reachable.other = links.vec_id
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
       min(other) AS component_id,
       min(other) = vec_id AS kept
FROM reachable
GROUP BY vec_id
