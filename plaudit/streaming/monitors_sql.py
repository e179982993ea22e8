"""DuckDB SQL for the running aggregates over the full change feed."""

from plaudit.plans.common_sql import CHANGE_FEED, score_by_length_sql
from plaudit.plans.language_sql import with_sentiment_sql
from plaudit.plans.terms_sql import VOCABULARY, vocabulary_sql

_POSTED = f"""
SELECT * REPLACE (update_id AS review_id), received_at > changed_at + INTERVAL 24 HOUR AS late
FROM ({CHANGE_FEED}) WHERE op = 'insert'"""

DAILY_SENTIMENT = f"""
SELECT business_id, changed_at::DATE AS day, count(*) FILTER (NOT late) AS reviews,
    count(*) FILTER (late) AS late_reviews,
    avg(sentiment_compound) FILTER (NOT late) AS mean_compound,
    count(*) FILTER (NOT late AND sentiment_compound <= -5) AS complaints
FROM ({with_sentiment_sql(_POSTED)}) WHERE business_id IS NOT NULL GROUP BY ALL"""

DAILY_ERRORS = f"""
SELECT changed_at::DATE AS day, count(*) AS observations, avg(prediction - useful) AS bias,
    sqrt(avg((prediction - useful) ** 2)) AS rmse,
    sqrt(avg((baseline - useful) ** 2)) AS baseline_rmse
FROM ({score_by_length_sql(CHANGE_FEED)}) WHERE op <> 'delete' AND useful IS NOT NULL GROUP BY ALL"""

FEED_VOCABULARY = f"""
SELECT term, feed.term_index, feed.occurrences, feed.doc_freq, saved.term_index AS stored_index
FROM ({vocabulary_sql(_POSTED)}) feed LEFT JOIN ({VOCABULARY}) saved USING (term)"""
