"""Hot key detection and salted joins for skewed data."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.execution import cached, is_broadcastable

_MIN_SALT_BUCKETS = 32
_SINGLE_MERGE_MAX_BUCKETS = 256
# Maximum number of items that Spark's frequent-items sketch can track.
_SKETCH_LIMIT = 1_000_000


def get_num_salt_buckets(df: DataFrame) -> int:
    """Return the number of salt buckets per hot key, based on the shuffle partition count."""
    return max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MIN_SALT_BUCKETS
    )


def salt(columns: Sequence[str], num_buckets: Column | int) -> Column:
    """Hash ``columns`` to a salt in ``[0, num_buckets)`` that is stable across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")


def find_hot_key_hashes(
    df: DataFrame, key: Column | str, min_rows: int = 0
) -> list[int]:
    """Return the ``xxhash64`` of each key in over roughly ``1 / get_num_salt_buckets`` of the rows.

    Runs in one pass without shuffling the input rows. Null is treated as a regular key. A key is
    never hot if its row count is below ``min_rows`` or the number of salt buckets.
    """
    num_buckets = get_num_salt_buckets(df)
    max_items_tracked = min(16 * num_buckets, _SKETCH_LIMIT)
    sketch_args = F.lit(min(num_buckets, max_items_tracked)), F.lit(max_items_tracked)
    sketch = F.call_function("approx_top_k", F.xxhash64(key), *sketch_args)
    # Sketch size grows with the shuffle partition count, so merge in groups when that is high.
    merge_keys = (
        [F.spark_partition_id() % num_buckets]
        if num_buckets > _SINGLE_MERGE_MAX_BUCKETS
        else []
    )
    merged_sketches = df.groupBy(*merge_keys).agg(
        F.count("*").alias("rows"), sketch.alias("top")
    )
    frequent_items = F.filter(
        "top", lambda entry: entry["count"] > F.col("rows") / (2 * num_buckets)
    )
    # A sentinel entry with a null item holds the total row count.
    total_entry = F.struct(
        F.lit(None).cast("long").alias("item"), F.col("rows").alias("count")
    )
    entries = merged_sketches.select(
        F.inline(F.concat(frequent_items, F.array(total_entry)))
    )
    counts_df = entries.groupBy("item").agg(F.sum("count").alias("count"))
    counts = dict(counts_df.orderBy(F.desc("count")).take(num_buckets + 1))
    threshold = max(counts.pop(None, 0) / num_buckets, num_buckets, min_rows)
    return [key_hash for key_hash, count in counts.items() if count > threshold]


class SaltedJoin:
    """Joins an arbitrarily skewed DataFrame to lookup tables with few rows per key.

    Rows with hot keys are salted by the ``spread_by`` columns, and only their matching lookup rows
    are replicated. Spark chooses the join strategy by size. Pass ``key_source`` to detect hot keys
    in a table that has the same keys as ``df`` but is cheaper to scan.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        spread_by: Sequence[str],
        key_source: DataFrame | None = None,
    ):
        self._rows, self._keys = df, [key]
        self._salts: dict[str, Column] = {}
        if hot_key_hashes := find_hot_key_hashes(key_source or df, key):
            num_buckets = F.when(
                F.xxhash64(key).isin(hot_key_hashes), get_num_salt_buckets(df)
            ).otherwise(1)
            self._rows = df.withColumn("_salt", salt(spread_by, num_buckets))
            self._keys.append("_salt")
            self._salts["_salt"] = F.explode(F.sequence(F.lit(0), num_buckets - 1))

    def join(self, lookup: DataFrame, how: str = "left") -> DataFrame:
        """Join to ``lookup``. Supports inner, left, semi and anti joins."""
        return self._rows.join(lookup.withColumns(self._salts), self._keys, how).drop(
            *self._salts
        )

    @contextmanager
    def repeatedly(self) -> Iterator["SaltedJoin"]:
        """Repartition, sort and cache the left side so joins in the block shuffle only lookups."""
        self._rows = self._rows.repartition(*self._keys).sortWithinPartitions(
            *self._keys
        )
        with cached(self._rows):
            yield self


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a lookup table with one narrow row per key: broadcast if small, otherwise salted."""
    if is_broadcastable(lookup):
        return df.join(F.broadcast(lookup), key, how)
    return SaltedJoin(df, key, spread_by).join(lookup, how)
