"""Parquet source tables. Each table is a file or directory at ``<data_dir>/<name>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_REVIEW = (
    "review_id string, business_id string, user_id string, stars bigint, date date, text string, "
    "useful bigint, funny bigint, cool bigint"
)

SCHEMAS = {
    "reviews": _REVIEW,
    "review_updates": (
        "update_id bigint, op string, changed_at timestamp_ntz, received_at timestamp_ntz, "
        + _REVIEW
    ),
    "businesses": (
        "business_id string, name string, address string, city string, state string, "
        "latitude double, longitude double, stars double, is_open bigint, "
        "categories array<string>, attributes array<string>, hours array<string>"
    ),
    "reviewers": (
        "user_id string, name string, member_since date, fans bigint, "
        "elite array<string>, friends array<string>"
    ),
    "tips": "business_id string, user_id string, date date, text string, likes bigint",
    "json_lines": "line_id bigint, dataset string, line string",
    "collection_docs": "object_id string, dataset string, document string",
    "tagged_sentences": "sentence_id bigint, tokens array<struct<word:string,tag:string>>",
    "sentiment_lexicon": "word string, valence double, booster double, negator boolean",
    "tag_lexicon": "word string, tag string",
    "stop_words": "word string",
    "colloquial_reviews": _REVIEW.replace("review_id string", "post_id bigint"),
    "sentiment_phrases": "phrase string, valence double, booster double",
}

# Review columns required by the models, and the allowed types for each.
_MODEL_INPUT_TYPES = {
    "review_id": ("string",),
    "business_id": ("string",),
    "user_id": ("string",),
    "text": ("string",),
    "useful": ("tinyint", "smallint", "int", "bigint", "float", "double"),
}
MODEL_INPUT = ("review_id", "business_id", "user_id", "review_text", "label")


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a job to infer it from Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, processing the oldest files first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a directory, whereas a glob can also match a single file.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
    return reader.parquet(table_path(escaped_dir, f"{{{name}}}"))


def as_model_input(reviews: DataFrame) -> DataFrame:
    """Rename ``text`` to ``review_text`` and ``useful`` to ``label``; cast the label to double."""
    renamed = reviews.withColumnsRenamed({"text": "review_text", "useful": "label"})
    return renamed.withColumn("label", F.col("label").cast("double"))


def require_model_columns(reviews: DataFrame) -> None:
    """Raise a ValueError if a model input column is missing or has the wrong type."""
    dtypes = dict(reviews.dtypes)
    errors = [
        f"{name} is {dtypes.get(name, 'missing')}"
        for name, allowed_types in _MODEL_INPUT_TYPES.items()
        if dtypes.get(name) not in allowed_types
    ]
    if errors:
        raise ValueError(f"The reviews do not fit the models: {'; '.join(errors)}")
