"""DuckDB SQL for the predictions of the closed-form models."""

from plaudit.plans.common_sql import REVIEWS, SCORED_REVIEWS

LENGTH_PREDICTIONS = f"""
SELECT review_id, business_id, is_train, label, num, prediction FROM ({SCORED_REVIEWS})"""

_SWEEPS = ",".join(
    f"""
    businesses_{iteration} AS MATERIALIZED (
        SELECT business_id, sum(residual - coalesce(shift, 0)) / (count(*) + 10) AS shift
        FROM fitted LEFT JOIN users_{iteration - 1} USING (user_id) GROUP BY business_id),
    users_{iteration} AS MATERIALIZED (
        SELECT user_id, sum(residual - coalesce(shift, 0)) / (count(*) + 10) AS shift
        FROM fitted LEFT JOIN businesses_{iteration} USING (business_id) GROUP BY user_id)"""
    for iteration in range(1, 11)
)

OFFSET_PREDICTIONS = f"""
WITH centred AS MATERIALIZED (
    SELECT *, avg(label) FILTER (is_train) OVER () AS mean FROM ({REVIEWS})),
fitted AS MATERIALIZED (
    SELECT business_id, user_id, label - mean AS residual
    FROM centred WHERE is_train AND label IS NOT NULL),
users_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS shift FROM fitted),
{_SWEEPS}
SELECT review_id, label, coalesce(businesses_10.shift, 0) AS business_offset,
    coalesce(users_10.shift, 0) AS user_offset, mean + business_offset + user_offset AS prediction
FROM centred LEFT JOIN businesses_10 USING (business_id) LEFT JOIN users_10 USING (user_id)
WHERE NOT is_train"""
