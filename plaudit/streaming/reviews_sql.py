"""DuckDB SQL for review states, features and top reviews over the full change feed."""

from plaudit.plans.common_sql import CHANGE_FEED, LATEST_CHANGES
from plaudit.plans.language_sql import FEATURE_LIST, with_features_sql
from plaudit.plans.refresh_sql import top_reviews_sql

LATEST_STATES = f"""
SELECT review_id, update_id, changed_at, op = 'delete' AS deleted,
    if(deleted, NULL, business_id) AS business_id, if(deleted, NULL, text) AS review_text,
    if(deleted, NULL, useful::DOUBLE) AS label, changes
FROM ({LATEST_CHANGES})"""

_TEXTS_BY_UPDATE = f"""
SELECT update_id AS review_id, review_id AS review, changed_at, text
FROM ({CHANGE_FEED}) WHERE op <> 'delete'"""

FEATURE_LOG = f"""
SELECT review_id AS update_id, review AS review_id, changed_at, {FEATURE_LIST}
FROM ({with_features_sql(_TEXTS_BY_UPDATE)})"""

FEED_TOP_REVIEWS = top_reviews_sql(
    f"SELECT * FROM ({LATEST_CHANGES}) WHERE op <> 'delete'"
)
