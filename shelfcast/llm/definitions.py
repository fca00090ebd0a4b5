"""DuckDB reference queries for results expressible in SQL. They compare all pairs, so only suit small tables."""

EMBEDDING_COMPONENTS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other_id
    FROM usable AS a
    JOIN usable AS b ON a.label = b.label AND len(a.vector) = len(b.vector) AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.93
),
reachable AS (
    SELECT vec_id, vec_id AS other_id FROM embeddings
    UNION
    SELECT reachable.vec_id, links.other_id FROM reachable JOIN links ON reachable.other_id = links.vec_id
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
    min(other_id) AS component_id,
    vec_id = min(other_id) AS kept
FROM reachable
GROUP BY vec_id
"""
