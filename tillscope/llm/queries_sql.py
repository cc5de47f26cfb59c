"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

BOILERPLATE_FREE_TEXTS = """
WITH parts AS (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents),
lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM parts
),
trimmed AS (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines),
sites AS (SELECT source, count(*) AS n_pages FROM documents GROUP BY source),
boilerplate AS (
    SELECT t.source, t.content
    FROM trimmed t JOIN sites s ON t.source IS NOT DISTINCT FROM s.source
    WHERE t.content != ''
    GROUP BY t.source, t.content, s.n_pages
    HAVING count(DISTINCT doc_id) >= 5 AND 100 * count(DISTINCT doc_id) > 2 * s.n_pages
),
cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (WHERE b.content IS NULL), '') AS text,
           count(b.content) AS n_lines_dropped
    FROM trimmed t LEFT JOIN boilerplate b ON t.source IS NOT DISTINCT FROM b.source AND t.content = b.content
    GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(n_lines_dropped, 0) AS n_lines_dropped
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

EXACT_DUPLICATES = r"""
WITH squeezed AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER equal AS keep_id,
       count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept,
       sha256(text) AS text_sha256
FROM squeezed
WINDOW equal AS (PARTITION BY text)
"""
