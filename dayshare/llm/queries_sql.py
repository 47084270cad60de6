"""DuckDB reference queries for the corpus results expressible in plain SQL, written for clarity rather than scale."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

EXACT_TOPK_SEARCH = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
        WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)]))
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM (SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.vector, other.vector)::BIGINT AS score
          FROM vectors AS asked JOIN vectors AS other ON asked.vec_id <> other.vec_id WHERE asked.vec_id % 50 = 0)
    QUALIFY rank <= 5"""

CUCKOO_EXACT_DEDUP = r"""
    SELECT doc_id, first(doc_id) OVER (PARTITION BY content ORDER BY size DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
    FROM (SELECT doc_id, coalesce(length(text), 0) AS size,
                 regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content FROM documents)"""

FM_SUBSTRING_DEDUP = f"""
    WITH words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents)),
    runs AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead AS size FROM words
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
    judged AS (SELECT *, size = 50 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS seen FROM runs),
    marked AS (
        SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

# All columns of ``language_model_scoring`` except the trigram score. The ``splits`` table flags held-out documents.
UNIGRAM_SCORES = f"""
    WITH tokens AS (
        SELECT doc_id, held_out, unnest(list_append({_WORDS.format(_LOWER_CASE)}, ' ')) AS token
        FROM documents JOIN splits USING (doc_id)),
    counts AS (SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT sum(n)::BIGINT AS train_tokens, count(*) AS distinct_tokens FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
           sum(log10((coalesce(n, 0) + 1) / (train_tokens + distinct_tokens + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL"""
