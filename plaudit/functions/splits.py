"""Reproducible training splits and cross-validation folds.

A row's side depends on its key alone, so it stays the same when the table is repartitioned, when
a task is retried and when other rows come or go.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 111
TRAIN_PERCENT = 70


def is_train(
    key: Column | str, percent: int = TRAIN_PERCENT, seed: int = SEED
) -> Column:
    """True for about ``percent`` of the keys; the others are held out."""
    return _hash(f"{seed}:", key) % 100 < percent


def assign_fold(key: Column | str, folds: int, seed: int = SEED) -> Column:
    """The key's fold, from 0 to ``folds - 1``, independent of its side of the split."""
    return (_hash(f"fold:{seed}:", key) % folds).cast("int")


def _hash(prefix: str, key: Column | str) -> Column:
    """The first 32 bits of the MD5 of prefix and key, which any other tool can reproduce."""
    hex_digits = F.substring(F.md5(F.concat(F.lit(prefix), key)), 1, 8)
    return F.conv(hex_digits, 16, 10).cast("bigint")
