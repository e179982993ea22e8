"""Deterministic train/test splits and sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions import splits
from plaudit.operators.skew import salt


def with_split(df: DataFrame, key: str = "review_id") -> DataFrame:
    """Add ``is_train``, which is true for about 70% of the keys."""
    return df.withColumn("is_train", splits.is_train(key))


def limit_by_key(df: DataFrame, key: str, num_keys: int) -> DataFrame:
    """Return the rows with the ``num_keys`` smallest keys, or all rows if there are fewer keys.

    The result is a simple filter on the key, so it is pushed down to the scan, preserves the input
    partitioning and is deterministic without caching.
    """
    if num_keys < 1:
        raise ValueError(f"The row limit must be at least 1, not {num_keys}")
    keys = df.select(key).filter(F.col(key).isNotNull())

    # The minima of ``num_keys`` hash buckets are distinct, so the largest is an upper bound on the
    # cutoff key. Only the few keys within that bound need to be sorted.
    bucket_minima = keys.groupBy(salt([key], 2 * num_keys)).agg(F.min(key).alias(key))
    upper_bound = _nth_smallest(bucket_minima, key, num_keys)
    candidates = keys if upper_bound is None else keys.filter(F.col(key) <= upper_bound)
    cutoff_key = _nth_smallest(candidates.distinct(), key, num_keys)
    return df if cutoff_key is None else df.filter(F.col(key) <= cutoff_key)


def _nth_smallest(df: DataFrame, key: str, n: int):
    key_count, max_key = df.orderBy(key).limit(n).agg(F.count(key), F.max(key)).first()
    return max_key if key_count == n else None
