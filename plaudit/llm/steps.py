"""Shared helpers for corpus operators: document keys and joining results back to the input.

Each operator works on its own narrow table and joins the results to the input as its last step.
Every input row therefore produces one output row with all its columns. A result column replaces an
input column of the same name, and no other column names are reserved.

A document is identified by ``doc_id`` and ``text``, either of which may be null. Rows that match on
both are the same document and get the same result.
"""

from collections.abc import Callable
from functools import wraps
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.execution import settings
from plaudit.operators.skew import find_hot_key_hashes
from plaudit.storage.workspace import materialize, scratch_folder, scratch_scope

DOCUMENT_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

# Upstream shuffle files are no longer needed once a table is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def document_key() -> Column:
    """Return a non-null document key that sorts by ``doc_id``, nulls first."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.alias("doc_id"), F.xxhash64("text").alias("text_hash")
    ).alias("document")


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, using ``lower`` as a fast path for pure ASCII text."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def with_random_key(docs: DataFrame, seed: int) -> DataFrame:
    """Wrap each row in a ``record`` struct and add a uniform random key, ``draw``.

    The key is a seeded hash of the document, so it is stable across task retries. Rows with a hot
    ``doc_id`` could overload one task, so they are also salted with a unique row id and
    materialized to keep that id stable.
    """
    random_key = F.xxhash64(F.lit(seed), document_key())
    records = docs.select(F.struct("*").alias("record"), random_key.alias("draw"))
    if not (hot_key_hashes := find_hot_key_hashes(docs, "doc_id")):
        return records
    is_hot = F.xxhash64("record.doc_id").isin(hot_key_hashes)
    salted_key = F.xxhash64("draw", F.monotonically_increasing_id())
    hot_records = materialize(records.filter(is_hot).withColumn("draw", salted_key))
    return records.filter(~is_hot).union(hot_records)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``results`` on its ``document`` key and add the columns derived from it.

    ``build_columns`` receives the matching result row as a struct, or null if there is no match.
    """
    join_key = unique_column_name(docs, "_document")
    result_col = unique_column_name(docs, "_found")
    keyed_results = results.select(
        F.col("document").alias(join_key), F.struct("*").alias(result_col)
    )
    joined = docs.withColumn(join_key, document_key()).join(
        keyed_results, join_key, "left"
    )
    return joined.withColumns(build_columns(F.col(result_col))).drop(
        join_key, result_col
    )


def self_contained(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialize its result in scratch space and clean up intermediate files.

    The step's first argument must be a DataFrame. The result has its lineage truncated and
    survives executor loss.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        output_dir = scratch_folder(spark)
        with scratch_scope(), settings(spark, _SHUFFLE_CLEANUP_CONF):
            return materialize(step(df, *args, **kwargs), output_dir)

    return wrapper
