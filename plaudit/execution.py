"""Spark execution helpers for partitioning, broadcasting, configuration and caching."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

BROADCAST_ROWS = 250_000
BROADCAST_BYTES = 32 << 20
CONCURRENT_JOBS = 4

Result = TypeVar("Result")

# Maps (session, config key) to the original value followed by the active overrides.
_conf_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_CONF_OVERRIDES_LOCK = Lock()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits across all cores before expensive per-row work.

    A scan with at least one split per core is returned unchanged to avoid shuffling large inputs.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    source = df._jdf.queryExecution().analyzed().collectLeaves().head()
    num_splits = max(
        len(df.inputFiles()), int(source.stats().sizeInBytes()) // split_bytes
    )
    return df if num_splits >= parallelism else df.repartition(parallelism)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a DataFrame is within ``BROADCAST_ROWS`` and ``BROADCAST_BYTES``."""
    row_bytes = estimate_value_bytes(F.struct("*"), df.schema)
    row_count, total_bytes = df.agg(
        F.count("*"), F.zeroifnull(F.sum(row_bytes))
    ).first()
    return row_count <= BROADCAST_ROWS and total_bytes <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough.

    Larger DataFrames fall back to a shuffle join, so the join keys must not be heavily skewed.
    """
    return F.broadcast(df) if is_broadcastable(df) else df


def estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size of a value in a Spark row, in bytes."""
    if isinstance(kind, StructType):
        return sum(
            (estimate_value_bytes(value[field.name], field.dataType) for field in kind),
            F.lit(8),
        )
    if isinstance(kind, ArrayType):
        zero = F.lit(0).cast("long")
        element_type = kind.elementType
        return 8 + F.zeroifnull(
            F.aggregate(
                value, zero, lambda acc, x: acc + estimate_value_bytes(x, element_type)
            )
        )
    if isinstance(kind, (StringType, BinaryType)):
        return 8 + F.zeroifnull(F.octet_length(value)).cast("long")
    return F.lit(8)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration.

    Contexts may overlap across threads. A key's original value is restored when the last context
    overriding it exits.
    """
    with _CONF_OVERRIDES_LOCK:
        for key, value in values.items():
            _conf_overrides.setdefault(
                (spark, key), [spark.conf.get(key, None)]
            ).append(value)
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _CONF_OVERRIDES_LOCK:
            for key, value in values.items():
                history = _conf_overrides[spark, key]
                del history[history.index(value, 1)]
                if history[-1] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, history[-1])
                if len(history) == 1:
                    del _conf_overrides[spark, key]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side data, such as a report or model parameters.

    The data is transferred with Arrow, so no Python workers are needed.
    """
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
