"""Filter a large table by a set of keys without shuffling the whole table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.execution import is_broadcastable

# Bloom filter size in 64-bit words, independent of the number of keys.
_FILTER_WORDS = 1 << 21
_BITS_PER_KEY = 3


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys`` on all columns of ``keys``. Column types must match.

    The join is null-safe. Small key sets are broadcast. For larger ones, a fixed-size Bloom filter
    is broadcast instead, and only the rows that pass it are shuffled for the exact join.
    """
    key_structs = keys.select(F.struct("*").alias("_wanted"))
    key_matches = F.struct(*keys.columns) == F.col("_wanted")
    if is_broadcastable(keys):
        return df.join(F.broadcast(key_structs), key_matches, "left_semi")
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(F.shiftright(key_hash, 32), F.lit(_FILTER_WORDS))
    bitmask = F.lit(0).cast("long")
    for i in range(_BITS_PER_KEY):
        bit_index = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi").join(
        key_structs, key_matches, "left_semi"
    )
