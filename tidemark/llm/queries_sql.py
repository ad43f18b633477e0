"""DuckDB reference queries over a ``documents`` view, covering the query results that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept,
       text_sha256
FROM (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
      FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)
"""

SOURCE_SIZES = r"""
SELECT doc_id, size, CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size
FROM (SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents)
"""

COMMON_NOTICE_POSITIONS = r"""
WITH lowered AS (
    SELECT row_number() OVER () AS row_no, doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), texts AS MATERIALIZED (
    SELECT row_no, doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM lowered
), onwards AS (
    SELECT row_no, place,
           list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS run
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts)
), places AS (
    SELECT row_no, place,
           CASE WHEN run = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
                WHEN run[:2] = ['apache', 'license'] THEN 'apache'
                WHEN run[:2] = ['cc', 'by'] THEN 'cc-by'
                WHEN run[:2] = ['mit', 'license'] THEN 'mit' END AS label
    FROM onwards
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (row_no)
GROUP BY row_no, doc_id, len(words)
"""
