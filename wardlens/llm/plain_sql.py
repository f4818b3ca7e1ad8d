"""Reference implementations of the corpus queries in plain DuckDB SQL, without indexes, for tests to compare against."""

_LOWER_CASE = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

REPEATED_LINES_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_LOWER_CASE}) AS line_key
    FROM lines
),
judged AS (SELECT *, line_key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS goes FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

_INDEX_WORDS = rf"regexp_extract_all(translate(coalesce(text, ''), {_LOWER_CASE}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_INDEX_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_INDEX_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width,
        unnest([words[first : first + width - 1] FOR first IN range(1, len(words) - width + 2)]) AS run
    FROM items
    WHERE width > 0
),
runs AS (
    SELECT doc_id, width,
        unnest([words[first : first + width - 1] FOR first IN range(1, len(words) - width + 2)]) AS run,
        unnest(range(1, len(words) - width + 2)) AS start
    FROM texts, (SELECT DISTINCT width FROM windows)
),
hits AS (SELECT doc_id, item_id, unnest(range(start, start + width)) AS place FROM runs JOIN windows USING (width, run))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_LOWER_CASE}), '[^\x20\x09-\x0D]+') AS words FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([words[first : first + 3] FOR first IN range(1, greatest(len(words) - 2, 2))]) AS run
    FROM texts
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(run) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS n
    FROM shingles AS one JOIN shingles AS other USING (run)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b
    FROM shared JOIN sizes AS of_a ON of_a.doc_id = a JOIN sizes AS of_b ON of_b.doc_id = b
    WHERE 100 * shared.n >= 85 * (of_a.n + of_b.n - shared.n)
),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = target
)
SELECT doc_id, n AS n_shingles, min(target) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""
