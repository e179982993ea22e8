"""DuckDB SQL for tokenization, part-of-speech tagging, sentiment scores and features."""

from plaudit.operators.linguistics import FEATURES
from plaudit.plans.common_sql import (
    TOKEN_COUNT,
    REVIEWS,
    WORDS,
    clean_text_sql,
    posexplode_sql,
    tokenize_sql,
)

FEATURE_LIST = ", ".join(FEATURES)


def tag_words_sql(words_query: str) -> str:
    """Return SQL that adds a ``tag`` column to rows of ``review_id``, ``pos`` and ``word``."""
    return f"""
    SELECT * EXCLUDE (initial), CASE
        WHEN initial = 'NN' AND lag(initial) OVER sentence IN ('TO', 'MD') THEN 'VB'
        WHEN initial = 'VB' AND lag(initial) OVER sentence = 'DT' THEN 'NN' ELSE initial END AS tag
    FROM (
        SELECT * EXCLUDE (tag), CASE
            WHEN tag IS NOT NULL THEN tag WHEN word LIKE '%ly' THEN 'RB'
            WHEN word LIKE '%ing' THEN 'VBG' WHEN word LIKE '%ed' THEN 'VBD'
            WHEN word LIKE '%est' THEN 'JJS'
            WHEN regexp_matches(word, '(ble|ful|ous|ive|less)$') THEN 'JJ'
            WHEN word LIKE '%s' THEN 'NNS' ELSE 'NN' END AS initial
        FROM ({words_query}) LEFT JOIN tag_lexicon USING (word))
    WINDOW sentence AS (PARTITION BY review_id ORDER BY pos)"""


def word_class_counts_sql(source: str) -> str:
    return f"""
    SELECT review_id,
        count(*) FILTER (tag LIKE 'JJ%')::INT AS character_adj,
        count(*) FILTER (tag LIKE 'NN%')::INT AS character_noun,
        count(*) FILTER (tag LIKE 'VB%')::INT AS character_verb,
        count(*) FILTER (tag LIKE 'RB%')::INT AS character_adv
    FROM ({source}) LEFT JOIN (
        SELECT review_id, arg_max(tag, pos) AS tag
        FROM ({tag_words_sql(posexplode_sql(source, WORDS, "word"))}) GROUP BY review_id, word) USING (review_id)
    GROUP BY review_id"""


def _apply_modifiers_sql(table: str, offset: int, boost_percent: int) -> str:
    return f"""
    SELECT * REPLACE (
        (v + sign(v) * lag(boost, {offset}, 0) OVER sentence * {boost_percent} // 100)
        * lag(flip, {offset}, 100) OVER sentence // 100 AS v)
    FROM {table} WINDOW sentence AS (PARTITION BY review_id ORDER BY pos)"""


def _percent_sql(numerator: str) -> str:
    thousandths = f"(2000 * {numerator} + whole) // (2 * whole)"
    return f"coalesce(trunc(({thousandths})::DOUBLE / 1000 * 100), 0)::INT"


def sentiment_scores_sql(source: str) -> str:
    """Return SQL for the four sentiment scores, using fixed-point valences in units of 1e-15."""
    scaled_one = "1000000000000000::HUGEINT"
    multi_char_words = f"list_filter({WORDS}, lambda word: length(word) > 1)"
    return f"""
    WITH known AS (
        SELECT review_id, pos, coalesce(valence * 1e6, 0)::HUGEINT * 1000000000 AS v,
            if(v = 0, coalesce(booster * 1e6, 0), 0)::HUGEINT * 1000000000 AS boost,
            if(v = 0 AND negator, -74, 100) AS flip,
            min(pos) FILTER (word = 'but') OVER (PARTITION BY review_id) AS contrast
        FROM ({posexplode_sql(source, multi_char_words, "word")}) LEFT JOIN sentiment_lexicon USING (word)),
    near AS ({_apply_modifiers_sql("known", 1, 100)}),
    middle AS ({_apply_modifiers_sql("near", 2, 95)}),
    far AS ({_apply_modifiers_sql("middle", 3, 90)}),
    weighed AS (
        SELECT review_id, v * (10 + 5 * coalesce(sign(pos - contrast), 0)) // 10 AS v FROM far),
    totals AS (
        SELECT review_id, sum(v)::DOUBLE / 1e15 AS net, sum(abs(v) + {scaled_one}) AS whole,
            sum(v + {scaled_one}) FILTER (v > 0) AS positive, sum({scaled_one} - v) FILTER (v < 0) AS negative,
            sum({scaled_one}) FILTER (v = 0) AS neutral
        FROM weighed GROUP BY review_id)
    SELECT review_id, {_percent_sql("negative")} AS sentiment_neg,
        {_percent_sql("neutral")} AS sentiment_neu, {_percent_sql("positive")} AS sentiment_pos,
        coalesce(trunc(round(net / sqrt(net * net + 15), 4) * 100), 0)::INT AS sentiment_compound
    FROM ({source}) LEFT JOIN totals USING (review_id)"""


def with_sentiment_sql(source: str) -> str:
    return f"SELECT * FROM ({source}) JOIN ({sentiment_scores_sql(source)}) USING (review_id)"


def with_features_sql(source: str) -> str:
    return f"""
    SELECT *, {TOKEN_COUNT} AS num
    FROM ({with_sentiment_sql(source)}) JOIN ({word_class_counts_sql(source)}) USING (review_id)"""


CLEANED_TEXTS = (
    f"SELECT review_id, {clean_text_sql('text')} AS cleaned_text FROM reviews"
)

REVIEW_TOKENS = f"""
SELECT review_id, {tokenize_sql(clean_text_sql("text"))} AS tokens, {TOKEN_COUNT} AS num, {WORDS} AS words,
    coalesce(array_to_string({WORDS}, ' '), '') AS normalized_text
FROM reviews"""

WORD_TAGS = tag_words_sql(posexplode_sql(REVIEWS, WORDS, "word"))

WORD_CLASS_COUNTS = word_class_counts_sql(REVIEWS)

SENTIMENT_SCORES = sentiment_scores_sql(REVIEWS)

FEATURE_TABLE = f"""
SELECT review_id, business_id, user_id, label, {FEATURE_LIST},
    [{FEATURE_LIST}]::DOUBLE[] AS features
FROM ({with_features_sql(REVIEWS)})"""

INDEXED_FEATURES = f"""
WITH entries AS MATERIALIZED (
    SELECT review_id, is_train, generate_subscripts(vector, 1) AS place, unnest(vector) AS value
    FROM (SELECT *, [{FEATURE_LIST}, sign(sentiment_compound)] AS vector
        FROM ({with_features_sql(REVIEWS)}))),
seen AS (
    SELECT *, row_number() OVER (PARTITION BY place ORDER BY value <> 0, value) - 1 AS number
    FROM (SELECT DISTINCT place, value FROM entries WHERE is_train)),
sizes AS (SELECT place, count(*) AS size FROM seen GROUP BY place)
SELECT review_id, is_train,
    list(if(size > 4, value, coalesce(number, size, 0))::DOUBLE ORDER BY place) AS indexed_features
FROM entries LEFT JOIN seen USING (place, value) LEFT JOIN sizes USING (place)
GROUP BY review_id, is_train"""
