"""DuckDB reference queries for the ``jobs`` expressible in SQL, written for clarity, not scale."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE
    split AS (SELECT doc_id, {_WORDS.format(text=_LOWERED)} AS words FROM documents),
    numbered AS (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
               generate_subscripts(words, 1) AS place
        FROM split),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
        FROM numbered QUALIFY place <= greatest(n_words - 4, 1)),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT one, other
        FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * n_shared >= 75 * (a.n_shingles + b.n_shingles - n_shared)),
    reached(doc_id, node) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, other FROM reached JOIN links ON one = node)
    SELECT doc_id, n_shingles, min(node) AS component_id, doc_id = min(node) AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""

# Exact k-NN ground truth. The approximate search must reach 90% recall against it.
EXACT_NEIGHBOURS = """
    SELECT q.vec_id AS query_id, v.vec_id,
           list_cosine_similarity(q.embedding::double[], v.embedding::double[]) AS score
    FROM embeddings q JOIN embeddings v ON q.vec_id % 50 = 0 AND q.vec_id <> v.vec_id
    QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY score DESC, v.vec_id) <= 5"""
