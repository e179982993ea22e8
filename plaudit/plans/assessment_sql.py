"""DuckDB queries for the errors, calibration and pick quality of the baseline and length models."""

from plaudit.plans.common_sql import (
    TOKEN_COUNT,
    REVIEWS,
    SCORED_REVIEWS,
    SLOPE,
    metrics,
)

_TRAINING = f"SELECT * FROM ({REVIEWS}) WHERE is_train AND label IS NOT NULL"
_HELD_OUT = f"""
SELECT *, avg(label) OVER () AS mean_label
FROM ({SCORED_REVIEWS}) WHERE NOT is_train AND label IS NOT NULL"""

BASELINE_METRICS = f"""
SELECT (SELECT count(*) FROM ({_TRAINING})) AS n_train, count(*) AS n_test,
    (SELECT avg(label) FROM ({_TRAINING})) AS baseline_prediction, {metrics("baseline")}
FROM ({_HELD_OUT})"""

LENGTH_LINE_METRICS = (
    f"SELECT count(*) AS n_test, {metrics('prediction')} FROM ({_HELD_OUT})"
)

_SCORES = {
    "model": "prediction",
    "newest": "date",
    "ideal": "label",
    "random": "business_id",
}

PICK_QUALITY = " UNION ALL ".join(f"""
    SELECT '{ranker}' AS ranker, count(*) AS businesses, avg(votes) AS mean_votes,
        avg(hits) AS hit_rate, avg(best) AS best_rate
    FROM (
        SELECT avg(label) AS votes, avg((label > 0)::INT) AS hits, avg((label = most)::INT) AS best
        FROM (
            SELECT *, max(label) OVER business AS most
            FROM ({_HELD_OUT}) WHERE business_id IS NOT NULL
            WINDOW business AS (PARTITION BY business_id)
            QUALIFY count(*) OVER business >= 2
                AND rank() OVER (PARTITION BY business_id ORDER BY {score} DESC NULLS LAST) = 1)
        GROUP BY business_id)""" for ranker, score in _SCORES.items())

CALIBRATION_DECILES = f"""
SELECT decile, count(*) AS reviews, min(prediction) AS min_prediction,
    max(prediction) AS max_prediction, avg(prediction) AS mean_prediction, avg(label) AS mean_label,
    sqrt(avg((label - prediction) ** 2)) AS rmse
FROM (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY prediction) - 1) // count(*) OVER ())::INT AS decile
    FROM ({_HELD_OUT}) WHERE prediction IS NOT NULL)
GROUP BY decile"""

YEARLY_ERRORS = f"""
WITH dated AS MATERIALIZED (
    SELECT year(date)::INT AS year, label, {TOKEN_COUNT} AS num
    FROM ({REVIEWS}) WHERE label IS NOT NULL AND date IS NOT NULL),
lines AS (
    SELECT years.year, count(*) AS n_train, avg(label) AS mean, {SLOPE} AS slope,
        avg(label) - {SLOPE} * avg(num) AS intercept
    FROM (SELECT DISTINCT year FROM dated) years JOIN dated ON dated.year < years.year
    GROUP BY years.year)
SELECT year, n_train, count(*) AS n_test, intercept, slope,
    sqrt(avg((label - intercept - slope * num) ** 2)) AS rmse,
    sqrt(avg((label - mean) ** 2)) AS baseline_rmse
FROM dated JOIN lines USING (year) GROUP BY ALL"""
