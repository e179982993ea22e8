"""DuckDB SQL for words missing from the lexicon and the rule-based tagger's confusion matrix."""

from plaudit.plans.common_sql import REVIEWS, WORDS, posexplode_sql
from plaudit.plans.language_sql import tag_words_sql

MISSING_WORDS = f"""
SELECT word, row_number() OVER (ORDER BY count(*) DESC, word)::INT AS position,
    count(*) AS occurrences, count(DISTINCT review_id) AS reviews,
    word IN (SELECT word FROM sentiment_lexicon) AS in_sentiment_lexicon
FROM ({posexplode_sql(REVIEWS, WORDS, "word")}) ANTI JOIN tag_lexicon USING (word)
GROUP BY word QUALIFY position <= 500"""

_SENTENCE_WORDS = """
SELECT sentence_id AS review_id, pos, lower(token.word) AS word, token.tag AS true_tag
FROM (SELECT sentence_id, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS token
    FROM tagged_sentences)
WHERE token.word IS NOT NULL"""

TAG_CONFUSION = f"""
SELECT true_tag, tag AS predicted_tag, count(*) AS tokens,
    count(*) / sum(count(*)) OVER (PARTITION BY true_tag) AS share
FROM ({tag_words_sql(_SENTENCE_WORDS)}) WHERE true_tag IS NOT NULL GROUP BY true_tag, tag"""
