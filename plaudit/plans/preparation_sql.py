"""DuckDB SQL for review validation, row limits and train/test splits."""

from plaudit.plans.common_sql import IS_TRAIN, REVIEWS, WORDS, review_hash_sql

REVIEW_VALIDATION_ERRORS = f"""
SELECT * FROM (
    SELECT review_id, unnest([
        CASE WHEN copies > 1 THEN 'repeated' END,
        CASE WHEN text IS NULL THEN 'null_text' WHEN len({WORDS}) = 0 THEN 'no_words' END,
        CASE WHEN useful IS NULL THEN 'null_label' WHEN useful < 0 THEN 'negative_label' END,
        CASE WHEN business_id IS NULL THEN 'null_business'
            WHEN business_id NOT IN (SELECT business_id FROM businesses)
            THEN 'unknown_business' END,
        CASE WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM reviewers)
            THEN 'unknown_user' END]) AS problem, copies
    FROM (SELECT *, count(*) AS copies FROM reviews GROUP BY ALL))
WHERE problem IS NOT NULL"""

MODEL_INPUT_ROWS = """
SELECT review_id, business_id, user_id, text AS review_text, useful::DOUBLE AS label FROM reviews"""

FIRST_REVIEWS = f"""
SELECT review_id, business_id, user_id, text AS review_text, label
FROM ({REVIEWS}) ORDER BY review_id LIMIT 1000"""

SPLIT_AND_FOLDS = f"""
SELECT review_id, business_id, label, is_train,
    CASE WHEN is_train THEN ({review_hash_sql("fold:111:")} % 2)::INT END AS fold_of_2,
    CASE WHEN is_train THEN ({review_hash_sql("fold:111:")} % 4)::INT END AS fold_of_4
FROM ({REVIEWS})"""

SUBSET_SIZES = " UNION ALL ".join(
    f"""
    SELECT '{subset}' AS subset, (SELECT count(*) FROM reviews WHERE {condition}) AS input_rows,
        count(*) AS reviews, count(label) AS labelled, count(DISTINCT business_id) AS businesses,
        avg(label) AS mean_label
    FROM ({REVIEWS}) WHERE {condition}"""
    for subset, condition in {
        "all": "true",
        "train": IS_TRAIN,
        "test": f"NOT {IS_TRAIN}",
    }.items()
)
