"""Shuffle a corpus into shards in two passes.

Records are assigned to buckets by a seeded hash, and each bucket is shuffled in memory.
Concatenating the buckets gives a uniformly random permutation (Rao, 1961; Sandelius, 1962), which
is split into shards balanced by row count. This needs no global sort and moves each record once.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plaudit.execution import estimate_value_bytes
from plaudit.llm.steps import with_random_key
from plaudit.storage.folders import Folder
from plaudit.storage.versions import new_version
from plaudit.storage.workspace import materialize, scratch_scope

SHARDS = 8
BUCKET_BYTES = 16 << 20


def fisher_yates(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(count)``."""
    permutation = list(range(count))
    swap_indices = rng.integers(np.arange(count), count).tolist()
    for i, j in enumerate(swap_indices):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def shuffle_into_shards(
    docs: DataFrame,
    shards: int = SHARDS,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Shard sizes differ by at most one row. Every row is assigned regardless of its contents, and
    duplicates are distributed like any other rows. With unique ids, the order depends only on the
    rows and the arguments. Each bucket holds about ``bucket_bytes``. Empty input gives empty
    output. Other columns are preserved unless an output column has the same name.
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, not {shards}")
    docs = docs.drop("shard", "slot")
    num_rows, total_bytes = docs.agg(
        F.count("*"), F.sum(estimate_value_bytes(F.struct("*"), docs.schema))
    ).first()
    num_buckets = max(math.ceil((total_bytes or 0) / bucket_bytes), shards)

    bucketed = with_random_key(docs, seed).withColumn(
        "bucket", F.pmod("draw", F.lit(num_buckets))
    )
    offsets = _offsets(materialize(bucketed.groupBy("bucket").count()), num_buckets)

    def shuffle_bucket(records: pa.Table, offset_table: pa.Table) -> pa.Table:
        bucket, offset = (column[0].as_py() for column in offset_table.columns)
        # Sort first so that the shuffle is deterministic across task retries.
        sort_order = np.argsort(records["draw"].to_numpy())
        permutation = sort_order[
            fisher_yates(len(sort_order), np.random.default_rng([seed, bucket]))
        ]
        positions = offset + np.arange(len(permutation))
        shard = positions * shards // num_rows
        slot = positions - (shard * num_rows + shards - 1) // shards
        shuffled = records["record"].take(permutation)
        return pa.table(
            {"record": shuffled, "shard": shard.astype(np.int32), "slot": slot}
        )

    schema = (
        bucketed.select("record").schema.add("shard", "integer").add("slot", "long")
    )
    buckets_with_offsets = bucketed.groupBy("bucket").cogroup(offsets.groupBy("bucket"))
    sharded = buckets_with_offsets.applyInArrow(shuffle_bucket, schema)
    return sharded.select("record.*", "shard", "slot")


def write_shards(
    docs: DataFrame,
    folder: Folder,
    shards: int = SHARDS,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of ``shuffle_into_shards`` as a new version of ``folder`` and read it back.

    Each shard is a ``shard=N`` partition directory of Parquet files, each sorted by ``slot``.
    """
    with scratch_scope(), new_version(folder) as target:
        sharded = shuffle_into_shards(docs, shards, seed, bucket_bytes)
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(target.path)
    return folder.spark.read.schema(sharded.schema).parquet(target.path)


def _offsets(counts: DataFrame, num_buckets: int) -> DataFrame:
    """Compute each ``bucket``'s ``offset`` as the total ``count`` of all preceding buckets.

    A two-level prefix sum, within and across blocks, limits each task to about
    ``sqrt(num_buckets)`` rows.
    """

    def exclusive_prefix_sum(window: WindowSpec) -> Column:
        return F.sum("count").over(window) - F.col("count")

    counts = counts.withColumn(
        "block", F.floor(F.col("bucket") / math.isqrt(num_buckets))
    )
    block_counts = counts.groupBy("block").agg(F.sum("count").alias("count"))
    block_offsets = block_counts.select(
        "block", exclusive_prefix_sum(Window.orderBy("block")).alias("base")
    )
    offset = F.col("base") + exclusive_prefix_sum(
        Window.partitionBy("block").orderBy("bucket")
    )
    return counts.join(block_offsets, "block").select("bucket", offset.alias("offset"))
