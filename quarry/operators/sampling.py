"""Reproducible exact-size sampling without replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_keys(df: DataFrame, key: str, k: int, seed: int) -> DataFrame:
    """Exactly ``min(k, distinct keys)`` distinct keys, chosen by the order of
    a seeded 64-bit hash of the key (ties by key).

    The hash depends only on seed and key, so the draw is the same whatever
    the partitioning; the plan is a distinct followed by a top-k
    (``TakeOrderedAndProject``), which keeps only k rows per task.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return keys.orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key)).limit(k)
