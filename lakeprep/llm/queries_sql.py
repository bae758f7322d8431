"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION
    SELECT true, item_id, text FROM benchmark
),
worded AS (
    SELECT is_item, id, md5(text) AS digest,
           regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM texts
),
shingles AS (
    SELECT DISTINCT is_item, id, digest,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)])
               AS shingle
    FROM worded
),
items AS (
    SELECT *, count(*) OVER (PARTITION BY id, digest) AS size FROM shingles WHERE is_item
),
leaks AS (
    SELECT held.digest, items.id AS item_id, count(DISTINCT shingle) / items.size AS containment
    FROM shingles held JOIN items USING (shingle)
    WHERE NOT held.is_item
    GROUP BY held.digest, items.id, items.digest, items.size
    HAVING containment >= 0.8
),
by_text AS (
    SELECT digest, list_sort(list(DISTINCT item_id)) AS item_ids, max(containment) AS containment
    FROM leaks GROUP BY digest
)
SELECT doc_id, digest IS NOT NULL AS contaminated, coalesce(item_ids, []) AS item_ids,
       coalesce(containment, 0) AS containment
FROM documents LEFT JOIN by_text ON digest = md5(text)
"""
