"""Brute-force DuckDB reference queries for the corpus reports that can be expressed in SQL."""

LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), judged AS (
    SELECT *, length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS goes
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item, least(len(words), 10) AS width, array_to_string(words[i:i + 9], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 8, 2))) AS i FROM items)
    WHERE len(words) > 0
), runs AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), phrases AS (
    SELECT doc_id, place, array_to_string(run[1:width], ' ') AS phrase
    FROM runs JOIN (SELECT DISTINCT width FROM windows) ON width <= len(run)
), hits AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS hit
    FROM phrases JOIN windows USING (phrase)
)
SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id"""
