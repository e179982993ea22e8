"""Corpus tables, each stored as a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its Parquet schema, which includes at least the columns in ``SCHEMAS``."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% held-out test split. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())
