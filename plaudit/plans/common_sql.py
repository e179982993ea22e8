"""Shared DuckDB SQL fragments for the jobs' reference queries.

The queries use straightforward windows and joins so that they validate the Spark jobs with an
independent implementation.
"""


def review_hash_sql(prefix: str) -> str:
    return f"('0x' || substr(md5('{prefix}' || review_id), 1, 8))::BIGINT"


def clean_text_sql(text: str) -> str:
    stripped = f"regexp_replace(coalesce({text}, ''), '[[:punct:]]', '', 'g')"
    return f"regexp_replace({stripped}, '[0-9]', ' ', 'g')"


def tokenize_sql(text: str) -> str:
    trimmed = f"regexp_replace(lower(coalesce({text}, '')), '[[:space:]]+$', '')"
    return f"""CASE WHEN regexp_full_match({text}, '[[:space:]]+') THEN []::VARCHAR[]
        ELSE string_split_regex({trimmed}, '[[:space:]]') END"""


def posexplode_sql(source: str, array_expr: str, output_col: str) -> str:
    """Return SQL that explodes ``array_expr`` into one row per review and element, with ``pos``."""
    return f"""
    SELECT review_id, (generate_subscripts(entries, 1) - 1)::INT AS pos, unnest(entries) AS {output_col}
    FROM (SELECT review_id, {array_expr} AS entries FROM ({source}))"""


def metrics(prediction: str) -> str:
    """Return SQL for the five metrics. Rows must have ``label`` and the overall ``mean_label``."""
    mse = f"avg((label - {prediction}) ** 2)"
    return f"""{mse} AS mse, sqrt({mse}) AS rmse, avg(abs(label - {prediction})) AS mae,
    1 - {mse} / nullif(var_pop(label), 0) AS r2,
    avg(({prediction} - mean_label) ** 2) AS explained_variance"""


IS_TRAIN = f"{review_hash_sql('111:')} % 100 < 70"
TOKEN_COUNT = f"len({tokenize_sql(clean_text_sql('text'))})::INT"
WORDS = (
    f"list_filter({tokenize_sql(clean_text_sql('text'))}, lambda token: token <> '')"
)

REVIEWS = (
    f"SELECT DISTINCT *, useful::DOUBLE AS label, {IS_TRAIN} AS is_train FROM reviews"
)
CHANGE_FEED = "SELECT DISTINCT * FROM review_updates"
LATEST_CHANGES = f"""
SELECT *, count(*) OVER (PARTITION BY review_id) AS changes FROM ({CHANGE_FEED})
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY changed_at DESC, update_id DESC) = 1"""

SLOPE = "coalesce(covar_pop(label, num) / nullif(var_pop(num), 0), 0)"
LENGTH_REGRESSION = f"""
SELECT {SLOPE} AS slope, avg(label) - {SLOPE} * avg(num) AS intercept, avg(label) AS mean
FROM (SELECT label, {TOKEN_COUNT} AS num FROM ({REVIEWS}) WHERE is_train AND label IS NOT NULL)"""


def score_by_length_sql(source: str) -> str:
    return f"""
    WITH line AS MATERIALIZED ({LENGTH_REGRESSION})
    SELECT *, (SELECT mean FROM line) AS baseline,
        (SELECT intercept FROM line) + (SELECT slope FROM line) * num AS prediction
    FROM (SELECT *, {TOKEN_COUNT} AS num FROM ({source}))"""


SCORED_REVIEWS = score_by_length_sql(REVIEWS)
BUSINESS_RANK = (
    "rank() OVER (PARTITION BY business_id ORDER BY prediction DESC NULLS LAST)::INT"
)
