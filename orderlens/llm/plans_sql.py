"""DuckDB queries for the corpus plans. They compare all pairs, so they are only suitable for small tables."""

from __future__ import annotations

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS components FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.components, v.components)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10"""

# Compute each node's degree and connected component from nodes (id) and symmetric links (id, other).
_COMPONENTS_SQL = """
reached AS (SELECT id, id AS root FROM nodes UNION SELECT other, root FROM reached JOIN links USING (id)),
components AS (
    SELECT id, (SELECT count(*) FROM links WHERE links.id = reached.id) AS n_links, min(root) AS component_id
    FROM reached GROUP BY id
)"""

EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id FROM embeddings),
vectors AS MATERIALIZED (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS components FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.id, b.id AS other FROM vectors a JOIN vectors b USING (label)
    WHERE a.id <> b.id AND list_cosine_similarity(a.components, b.components) >= 0.98
), {_COMPONENTS_SQL}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM components"""

SIMILAR_DOCUMENTS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT id, unnest([words[n:n + 3] FOR n IN generate_series(1, greatest(len(words) - 3, 1))]) AS shingle
    FROM texts WHERE len(words) > 0
), nodes AS (SELECT id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (id) GROUP BY id),
shared AS (
    SELECT a.id, b.id AS other, count(*) AS overlap FROM shingles a JOIN shingles b USING (shingle)
    WHERE a.id <> b.id GROUP BY ALL
), links AS (
    SELECT shared.id, other FROM shared JOIN nodes a ON a.id = shared.id JOIN nodes b ON b.id = other
    WHERE 100 * overlap >= 85 * (a.n_shingles + b.n_shingles - overlap)
), {_COMPONENTS_SQL}
SELECT id AS doc_id, n_shingles, component_id, n_links, id = component_id AS kept
FROM nodes JOIN components USING (id)"""
