"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
), windows AS (
    SELECT *, IF(place + 49 <= n_words, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeated FROM windows
), covered AS (
    SELECT *, bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = r"""
WITH split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION SELECT true, item_id, text FROM benchmark)
), placed AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place
    FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY is_item, id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS passage
    FROM placed JOIN (SELECT DISTINCT least(n_words, 13) AS width FROM placed WHERE is_item)
      ON NOT is_item OR width = least(n_words, 13)
    QUALIFY place + width <= n_words
), occurrences AS (
    SELECT doc.id AS doc_id, item.id AS item_id, width, doc.place, doc.place - item.place AS shift,
           doc.place - row_number() OVER (PARTITION BY doc.id, item.id, shift ORDER BY doc.place) AS run
    FROM windows doc JOIN windows item USING (passage, width) WHERE item.is_item AND NOT doc.is_item
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit FROM occurrences) GROUP BY doc_id
), longest AS (
    SELECT doc_id, min(place) AS first_word, max(place + width) - min(place) AS n_matched
    FROM occurrences GROUP BY doc_id, item_id, shift, run
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY n_matched DESC, first_word) = 1
)
SELECT doc_id, n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= n_words, false) AS contaminated,
       coalesce(n_matched, 0) AS longest_match_words, first_word AS longest_match_start
FROM (SELECT id AS doc_id, len(words) AS n_words FROM split WHERE NOT is_item)
LEFT JOIN hits USING (doc_id) LEFT JOIN longest USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM split)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(n - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT src, dst FROM shared JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), starts AS (
    SELECT lang, unnest(list_transform(range(1, len(words) + 1), lambda i: words[i:i + 4])) AS ahead FROM pieces
), frequent AS (
    SELECT lang, ahead[:size] AS words, count(*) AS f
    FROM starts JOIN range(1, 6) AS sizes(size) ON size <= len(ahead) GROUP BY ALL HAVING f >= 100
), nested AS (
    SELECT lang, words[low:high] AS words, max(f) AS longer
    FROM frequent JOIN range(1, 6) AS lows(low) ON low <= len(words) JOIN range(1, 6) AS highs(high)
        ON high BETWEEN low AND len(words) AND high - low + 1 < len(words)
    GROUP BY ALL
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k
    FROM frequent LEFT JOIN nested USING (lang, words) WHERE coalesce(longer, 0) < f
), scored AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.f AS l, rest.f AS r, n,
           CAST(1000 * CAST(a AS HUGEINT) * n // (CAST(head.f AS HUGEINT) * rest.f) AS BIGINT) AS score
    FROM cuts JOIN (SELECT lang, count(*) AS n FROM starts GROUP BY lang) USING (lang)
    JOIN frequent AS head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN frequent AS rest ON rest.lang = cuts.lang AND rest.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""
