"""Brute-force DuckDB SQL reference queries for three of the jobs. Tests compare job output against these."""

BEST_MATCHES_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
"""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM vectors a JOIN vectors b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reached
GROUP BY vec_id
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place:place + 2], ' ') AS shingle
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
         unnest(generate_series(1, greatest(len(words) - 2, 1))) AS places(place)
    WHERE len(words) > 0
), sets AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sets a JOIN sets b USING (shingle)
    WHERE a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached
GROUP BY doc_id
"""
