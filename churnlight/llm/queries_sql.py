"""Brute-force DuckDB reference SQL for the two near-duplicate queries."""

_REACHABLE = """
reachable(start, other) AS (
    SELECT row_no, row_no FROM numbered
    UNION
    SELECT start, links.other FROM reachable JOIN links ON links.one = reachable.other
)"""

NEAR_DUPLICATE_TEXTS = rf"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM numbered
),
shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w,
                                      lead(word, 3) OVER w, lead(word, 4) OVER w) AS shingle
    FROM placed
    WINDOW w AS (PARTITION BY row_no ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
),
sizes AS (SELECT row_no, count(*) AS n FROM shingles GROUP BY row_no),
shared AS (
    SELECT a.row_no AS one, b.row_no AS other, count(*) AS overlap
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.row_no = one JOIN sizes b ON b.row_no = other
    WHERE 100 * overlap >= 75 * (a.n + b.n - overlap)
),{_REACHABLE}
SELECT own.doc_id, coalesce(n, 0) AS n_shingles, min(reached.doc_id) AS component_id
FROM numbered own
LEFT JOIN sizes USING (row_no)
JOIN reachable ON start = own.row_no
JOIN numbered reached ON reached.row_no = other
GROUP BY own.row_no, own.doc_id, n
"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
),
usable AS MATERIALIZED (
    FROM numbered
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT a.row_no AS one, b.row_no AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v)
    WHERE a.row_no <> b.row_no AND list_cosine_similarity(a.v, b.v) >= 0.93
),{_REACHABLE},
degrees AS (SELECT one AS row_no, count(*) AS n FROM links GROUP BY one)
SELECT own.vec_id, coalesce(n, 0) AS n_links, min(reached.vec_id) AS component_id,
       own.vec_id IS NOT DISTINCT FROM min(reached.vec_id) AS kept
FROM numbered own
LEFT JOIN degrees USING (row_no)
JOIN reachable ON start = own.row_no
JOIN numbered reached ON reached.row_no = other
GROUP BY own.row_no, own.vec_id, n
"""
