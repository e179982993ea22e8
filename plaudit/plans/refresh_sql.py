"""DuckDB SQL for the expected contents of the refreshed tables, computed as full rebuilds."""

from plaudit.plans.common_sql import (
    BUSINESS_RANK,
    LATEST_CHANGES,
    REVIEWS,
    score_by_length_sql,
)
from plaudit.plans.language_sql import FEATURE_LIST, with_features_sql

_COLUMNS = "review_id, business_id, user_id, stars, date, text, useful, funny, cool"


def top_reviews_sql(source: str) -> str:
    return f"""
    SELECT review_id, business_id, prediction FROM ({score_by_length_sql(source)})
    WHERE business_id IS NOT NULL QUALIFY {BUSINESS_RANK} = 1"""


MERGED_REVIEWS = f"""
SELECT {_COLUMNS}, changed_at FROM ({LATEST_CHANGES}) WHERE op <> 'delete'
UNION ALL
SELECT {_COLUMNS}, NULL FROM ({REVIEWS}) ANTI JOIN review_updates USING (review_id)"""

REFRESHED_FEATURES = f"""
SELECT merged.review_id,
    CASE WHEN original.review_id IS NULL THEN 'new'
        WHEN original.text IS DISTINCT FROM merged.text THEN 'edited' ELSE 'kept' END AS status,
    merged.useful::DOUBLE AS label, {FEATURE_LIST}
FROM ({with_features_sql(MERGED_REVIEWS)}) merged
LEFT JOIN ({REVIEWS}) original ON merged.review_id = original.review_id"""

CHANGED_PICKS = f"""
SELECT business_id, review_id,
    CASE WHEN count(*) = 2 THEN 'kept' WHEN max(is_new) THEN 'added' ELSE 'removed' END AS status,
    first(prediction ORDER BY is_new DESC) AS prediction
FROM (
    SELECT *, false AS is_new FROM ({top_reviews_sql(REVIEWS)})
    UNION ALL
    SELECT *, true FROM ({top_reviews_sql(MERGED_REVIEWS)}))
GROUP BY business_id, review_id"""
