"""DuckDB SQL for review recommendations based on votes and on the linear length model."""

from plaudit.plans.common_sql import (
    BUSINESS_RANK,
    REVIEWS,
    SCORED_REVIEWS,
    score_by_length_sql,
)
from plaudit.plans.language_sql import with_sentiment_sql

MOST_VOTED = f"""
SELECT review_id, business_id, label AS score,
    rank() OVER (PARTITION BY business_id ORDER BY label DESC NULLS LAST)::INT AS rank
FROM ({REVIEWS}) QUALIFY rank <= 3"""

VOTED_PICKS = f"""
SELECT review_id, business_id, prediction, label, {BUSINESS_RANK} AS rank
FROM ({SCORED_REVIEWS}) WHERE NOT is_train QUALIFY rank = 1 AND label > 0"""

_BEST = ", ".join(
    f"first({column} ORDER BY prediction DESC, review_id) FILTER ({category}) AS {category}_{column}"
    for category in ("praise", "complaint")
    for column in ("review_id", "prediction")
)

PRAISE_AND_COMPLAINTS = f"""
SELECT business_id, count(*) FILTER (praise) AS praises, count(*) FILTER (complaint) AS complaints,
    {_BEST}
FROM (
    SELECT *, sentiment_compound >= 5 AS praise, sentiment_compound <= -5 AS complaint
    FROM ({score_by_length_sql(with_sentiment_sql(REVIEWS))}) WHERE business_id IS NOT NULL)
GROUP BY business_id"""
