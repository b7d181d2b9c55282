"""DuckDB queries for the corpus jobs that can be expressed in SQL."""

HIGHEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum(list_transform(list_zip(q.vector, c.vector), lambda p: p[1] * p[2])), 0)
            ::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 20
"""

ARCHIVE_RECORDS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), resolved AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM resolved
"""

TEXTS_WITHOUT_COMMON_LINES = """
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS content, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
), marked AS (
    SELECT *, bare <> '' AND count(DISTINCT source) OVER (PARTITION BY bare) >= 10 AS is_spread
    FROM (
        SELECT *, trim(content, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM lines
    )
), carriers AS (
    SELECT doc_id, bool_and(is_spread OR bare = '') AS is_emptied,
        CASE WHEN 2 * length(string_agg(content, chr(10)) FILTER (NOT is_spread))
                > length(string_agg(content, chr(10)))
            THEN first(bare ORDER BY length(bare) DESC, bare DESC) FILTER (NOT is_spread)
            ELSE first(bare ORDER BY length(bare) DESC, bare DESC) END AS longest,
        left(longest, 32) AS head, right(longest, 32) AS tail
    FROM marked
    GROUP BY doc_id
), judged AS (
    SELECT bare, bool_or(is_emptied)
        AND count(DISTINCT head) + count(DISTINCT tail) - count(DISTINCT (head, tail))
            < greatest(10, count(DISTINCT text) / 20) AS is_copied
    FROM marked JOIN carriers USING (doc_id) JOIN documents USING (doc_id)
    WHERE is_spread
    GROUP BY bare
), cleaned AS (
    SELECT doc_id, count(*) FILTER (goes) AS n_removed,
        coalesce(string_agg(content, chr(10) ORDER BY place) FILTER (NOT goes), '') AS text
    FROM (SELECT *, is_spread AND NOT is_copied AS goes FROM marked LEFT JOIN judged USING (bare))
    GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(n_removed, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
