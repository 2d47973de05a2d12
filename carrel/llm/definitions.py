"""DuckDB reference SQL for the corpus jobs with exactly specified results. Written for clarity, not for scale."""

from string import ascii_lowercase, ascii_uppercase

_NORMALISED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(normalised) AS text_sha256
FROM (SELECT doc_id, {_NORMALISED} AS normalised FROM documents)
WINDOW copies AS (PARTITION BY normalised)
"""

NEAREST_EMBEDDINGS_SQL = """
WITH signs AS (
    SELECT vec_id, array_to_string([CASE WHEN x > 0 AND NOT isnan(x) THEN '1' ELSE '0' END FOR x IN embedding], '') AS s
    FROM embeddings WHERE len(embedding) > 0
), codes AS (SELECT vec_id, rpad(s, ((length(s) + 7) // 8 * 8)::INT, '0') AS code FROM signs)
SELECT q.vec_id AS query_id,
    (row_number() OVER (PARTITION BY q.vec_id ORDER BY hamming(q.code, c.code), c.vec_id))::INT AS rank,
    c.vec_id, hamming(q.code, c.code) AS distance
FROM codes q JOIN codes c ON length(q.code) = length(c.code)
WHERE q.vec_id % 20 = 0
QUALIFY rank <= 10
"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_NORMALISED}, '[^\x20\x09-\x0D]+') AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', w[i], w[i + 1], w[i + 2], w[i + 3]) AS s
    FROM (SELECT *, unnest(range(1, greatest(len(w) - 2, 2))) AS i FROM words WHERE len(w) > 0)
), sizes AS (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (s) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""
