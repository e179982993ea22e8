"""Deterministic partitioning for reproducible training of randomized models."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from plaudit.execution import cached

PARTITION_STEP = 8
FIRST_STEP_ROWS = 10_000
MAX_PARTITION_ROWS = 500_000
COARSE_STEP = 24
COARSE_PARTITION_ROWS = 100_000


def partition_count(rows: int) -> int:
    """Return a partition count that scales with sqrt(rows) until partitions reach maximum size.

    For example: 8 for 10,000 rows, 80 for 1 million and 800 for 100 million.
    """
    steps = max(math.ceil(math.sqrt(rows / FIRST_STEP_ROWS)), 1)
    return max(PARTITION_STEP * steps, math.ceil(rows / MAX_PARTITION_ROWS))


def task_count(spark: SparkSession, rows: int) -> int:
    """Return the smallest multiple of the core count that keeps tasks within the row limit."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(math.ceil(rows / (num_cores * MAX_PARTITION_ROWS)), 1)


def stable_layout(
    rows: DataFrame, num_rows: int, coarse: bool = False
) -> AbstractContextManager[DataFrame]:
    """Cache ``rows``, deterministically partitioned and sorted by ``review_id``.

    Random forests and topic models sample per partition, so a seed only reproduces a fit if each
    partition has the same rows in the same order, even on another cluster, with different input
    files or after executor loss. ``coarse`` uses fewer partitions for large tables, for fits with
    many cheap passes where task startup overhead would otherwise dominate.
    """
    num_partitions = partition_count(num_rows)
    if coarse and num_partitions > COARSE_STEP:
        steps = math.ceil(num_rows / (COARSE_STEP * COARSE_PARTITION_ROWS))
        num_partitions = min(num_partitions, COARSE_STEP * steps)
    return cached(
        rows.repartition(num_partitions, "review_id").sortWithinPartitions("review_id")
    )
