"""Readers for MongoDB collections, from either a live database or an export."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.execution import ensure_min_partitions
from plaudit.functions.json_values import strip_wrappers
from plaudit.sources.inference import parse_with_inferred_schema
from plaudit.sources.tables import read_table

log = logging.getLogger(__name__)

URI_CONFIG_KEY = "spark.mongodb.read.connection.uri"

_UTC_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'",
}


def read_live_collection(
    spark: SparkSession,
    collection: str,
    uri: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Read a live MongoDB collection using the schema inferred by the connector.

    Requires the MongoDB Connector for Spark, version 10 or later, on the classpath. Omitted
    options fall back to the URI or the session's ``spark.mongodb.read.*`` settings.
    """
    options = {"collection": collection, "connection.uri": uri, "database": database}
    provided_options = {
        name: value for name, value in options.items() if value is not None
    }
    return spark.read.format("mongodb").options(**provided_options).load()


def is_live(spark: SparkSession, uri: str | None, path: str | None) -> bool:
    """Return True if ``uri`` is given, or if ``path`` is None and the session has a MongoDB URI."""
    return bool(uri or (path is None and spark.conf.get(URI_CONFIG_KEY, None)))


def read_collection(
    spark: SparkSession,
    collection: str,
    *,
    database: str | None = None,
    uri: str | None = None,
    path: str | None = None,
    data_dir: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Read all fields of a collection, and log its source and inferred schema.

    Uses the live database if configured, otherwise the export at ``path`` or in ``data_dir``. For
    exports, Extended JSON values are unwrapped and malformed documents go to ``_corrupt_record``.
    """
    if is_live(spark, uri, path):
        source = "the running database"
        df = read_live_collection(spark, collection, uri, database)
    elif path is None and data_dir is None:
        raise ValueError(
            "A collection needs the address of its database or the path of an export"
        )
    else:
        raw_df = read_raw_exported_records(spark, data_dir, collection, path)
        source = f"the export at {path or data_dir}"
        df = parse_with_inferred_schema(
            raw_df, strip_wrappers(F.col("raw")), F.col("raw")
        )
    log.info(
        "Read collection %s from %s as %s", collection, source, df.schema.simpleString()
    )
    return df if limit is None else df.limit(limit)


def read_raw_live_records(
    spark: SparkSession, collection: str, uri: str | None = None
) -> DataFrame:
    """Read a live collection as raw JSON records, so it gets the same validation as an export."""
    documents = read_live_collection(spark, collection, uri)
    timestamp_cols = [
        name for name, dtype in documents.dtypes if dtype.startswith("timestamp")
    ]
    wrapped_dates = {
        name: F.struct(F.col(name).alias("$date")) for name in timestamp_cols
    }
    position = F.col("_id").cast("string").alias("position")
    raw_json = F.to_json(F.struct("*"), _UTC_TIMESTAMP_OPTIONS)
    return documents.withColumns(wrapped_dates).select(position, raw_json.alias("raw"))


def read_raw_exported_records(
    spark: SparkSession, data_dir: str | None, collection: str, path: str | None = None
) -> DataFrame:
    """Read an exported collection as raw JSON records, with the object ID as ``position``.

    Reads the files at ``path`` if given, otherwise the ``collection_docs`` table. For files, the
    ID comes from ``_id``, with or without an ``$oid`` wrapper, and is null if ``_id`` is missing.
    """
    if path is not None:
        id_candidates = (
            F.get_json_object("value", field) for field in ("$._id['$oid']", "$._id")
        )
        object_id = F.coalesce(*id_candidates).alias("position")
        return spark.read.text(path).select(object_id, F.col("value").alias("raw"))
    documents = ensure_min_partitions(read_table(spark, data_dir, "collection_docs"))
    return documents.filter(F.col("dataset") == collection).select(
        F.col("object_id").alias("position"), F.col("document").alias("raw")
    )
