"""DuckDB SQL for term extraction, vocabularies and term reports."""

from plaudit.plans.common_sql import REVIEWS, posexplode_sql, tokenize_sql


def term_uses(source: str) -> str:
    all_tokens = posexplode_sql(source, tokenize_sql("text"), "term")
    return f"SELECT * FROM ({all_tokens}) ANTI JOIN stop_words ON term = word"


def vocabulary_sql(source: str) -> str:
    return f"""
    SELECT term, (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS term_index,
        count(*) AS occurrences, count(DISTINCT review_id) AS doc_freq,
        ln(((SELECT count(*) FROM ({source})) + 1) / (count(DISTINCT review_id) + 1)) AS idf
    FROM ({term_uses(source)}) GROUP BY term HAVING count(DISTINCT review_id) >= 2
    ORDER BY count(*) DESC, term LIMIT 250"""


_LABELLED = f"SELECT * FROM ({REVIEWS}) WHERE label IS NOT NULL"

REVIEW_TERMS = f"""
SELECT review_id, terms, (len(tokens) - len(terms))::INT AS removed
FROM (
    SELECT *, list_filter(tokens, lambda token: NOT list_contains(stop_list, token)) AS terms
    FROM (SELECT review_id, {tokenize_sql("text")} AS tokens,
        (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list FROM reviews))"""

VOCABULARY = vocabulary_sql(REVIEWS)

TERM_WEIGHTS = f"""
SELECT review_id, term, term_index, count(*)::INT AS term_count, count(*) * idf AS weight
FROM ({term_uses(REVIEWS)}) JOIN ({VOCABULARY}) USING (term)
GROUP BY review_id, term, term_index, idf"""

VOTES_BY_TERM = f"""
WITH labelled AS ({_LABELLED}),
users AS (SELECT DISTINCT term, review_id FROM ({term_uses(_LABELLED)}))
SELECT term, count(label) AS reviews, avg(label) AS mean_with,
    ((SELECT sum(label) FROM labelled) - coalesce(sum(label), 0))
    / nullif((SELECT count(*) FROM labelled) - count(label), 0) AS mean_without
FROM ({VOCABULARY}) LEFT JOIN users USING (term) LEFT JOIN labelled USING (review_id)
GROUP BY term"""

HELD_OUT_COVERAGE = " UNION ALL ".join(f"""
    SELECT {size} AS vocab_size, coalesce(sum(used), 0)::BIGINT AS occurrences,
        coalesce(sum(known), 0)::BIGINT AS known_occurrences,
        count(*) FILTER (known = 0) AS uncovered_reviews
    FROM (
        SELECT count(term) AS used, count(*) FILTER (term_index < {size}) AS known
        FROM ({_LABELLED} AND NOT is_train)
        LEFT JOIN ({term_uses(REVIEWS)}) USING (review_id)
        LEFT JOIN ({vocabulary_sql(f"{_LABELLED} AND is_train")}) USING (term)
        GROUP BY review_id)""" for size in (150, 200, 250))

BUSINESS_KEYWORDS = f"""
SELECT business_id,
    row_number() OVER (PARTITION BY business_id ORDER BY count(*) * idf DESC, term)::INT
        AS position,
    term, count(*) AS occurrences, count(*) * idf AS weight
FROM ({term_uses(REVIEWS)}) JOIN ({VOCABULARY}) USING (term) JOIN ({REVIEWS}) USING (review_id)
WHERE business_id IS NOT NULL AND term <> ''
GROUP BY business_id, term, idf QUALIFY position <= 5"""
