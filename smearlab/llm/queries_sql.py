"""Brute-force DuckDB SQL for two :mod:`smearlab.llm.queries` queries, with no prefix filters, signatures or hashing."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
    WITH texts AS (SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents),
    windows AS (
        SELECT item_id::VARCHAR AS item_id, least(len(words), 10) AS size,
               unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
        FROM (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark) WHERE len(words) > 0
    ),
    stretches AS (
        SELECT row_no, size, unnest(range(1, len(words) - size + 2)) AS start,
               unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS passage
        FROM texts, (SELECT DISTINCT size FROM windows)
    ),
    hits AS (
        SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
               string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
        FROM (
            SELECT row_no, item_id, unnest(range(start, start + size)) AS place
            FROM stretches JOIN windows USING (size, passage)
        )
        GROUP BY row_no
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
           sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
    FROM texts LEFT JOIN hits USING (row_no)
"""

JACCARD_COMPONENTS = rf"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
    ),
    shingles AS (
        SELECT DISTINCT doc_id,
               unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
        FROM texts WHERE len(words) > 0
    ),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
    members AS (FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other
        FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
    ),
    reached(doc_id, found) AS (
        SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, other FROM reached JOIN links ON one = found
    )
    SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id
    FROM texts LEFT JOIN sizes USING (doc_id)
    LEFT JOIN (SELECT doc_id, min(found) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
