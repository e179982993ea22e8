"""DuckDB SQL for feature profiling."""

from plaudit.operators.linguistics import FEATURES
from plaudit.plans.common_sql import REVIEWS
from plaudit.plans.language_sql import with_features_sql, with_sentiment_sql
from plaudit.plans.loading_sql import JSON_REVIEWS

_PROFILES = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count(*) AS reviews, avg({name}) AS mean_value,
        stddev_pop({name}) AS stddev_value, min({name}) AS min_value, max({name}) AS max_value,
        if(var_pop({name}) * var_pop(label) > 0, corr({name}, label), NULL) AS correlation
    FROM labelled""" for name in FEATURES)

FEATURE_PROFILES = f"""
WITH labelled AS MATERIALIZED (SELECT * FROM ({with_features_sql(REVIEWS)}) WHERE label IS NOT NULL)
{_PROFILES}"""

_FEATURE_VALUES = " UNION ALL ".join(
    f"SELECT '{name}' AS feature, is_new, {name} AS value FROM both_sets"
    for name in FEATURES
)
_NEW_TEXTS = f"SELECT review_id, review_text AS text FROM ({JSON_REVIEWS})"

FEATURE_DRIFT = f"""
WITH both_sets AS MATERIALIZED (
    SELECT *, false AS is_new FROM ({with_features_sql(REVIEWS)}) WHERE is_train AND label IS NOT NULL
    UNION ALL BY NAME SELECT *, true AS is_new FROM ({with_features_sql(_NEW_TEXTS)})),
placed AS (
    SELECT *,
        count_if(is_new) OVER up_to / nullif(count_if(is_new) OVER whole, 0)
            - count_if(NOT is_new) OVER up_to / nullif(count_if(NOT is_new) OVER whole, 0) AS gap,
        value < min(value) FILTER (NOT is_new) OVER whole
            OR value > max(value) FILTER (NOT is_new) OVER whole AS is_outside
    FROM ({_FEATURE_VALUES})
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value))
SELECT feature, count(*) FILTER (NOT is_new) AS n_train, count(*) FILTER (is_new) AS n_new,
    avg(value) FILTER (NOT is_new) AS train_mean, avg(value) FILTER (is_new) AS new_mean,
    max(abs(gap)) AS distance, count(*) FILTER (is_outside) AS out_of_range
FROM (SELECT unnest({list(FEATURES)}) AS feature) LEFT JOIN placed USING (feature)
GROUP BY feature"""

SENTIMENT_BY_STARS = f"""
SELECT stars, tone, count(*) AS reviews,
    count(*) / sum(count(*)) OVER (PARTITION BY stars) AS share,
    avg(sentiment_compound) AS mean_compound, avg(label) AS mean_useful
FROM (
    SELECT *, CASE WHEN sentiment_compound >= 5 THEN 'positive'
        WHEN sentiment_compound <= -5 THEN 'negative' ELSE 'neutral' END AS tone
    FROM ({with_sentiment_sql(REVIEWS)}) WHERE stars IS NOT NULL)
GROUP BY stars, tone"""
