"""Seeded sampling that does not depend on partitioning or row order.

Each key gets a pseudo-random sort value ``md5(seed:key)``; the sample is the
``n`` keys with the smallest values. The same seed on the same data always
draws the same keys, each key is equally likely to be drawn, and Spark runs
the ``orderBy().limit(n)`` as a distributed top-n (each task keeps its own
best ``n`` before the merge).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_order(key: str | Column, seed: int) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def sample_keys(keys: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """``n`` distinct keys drawn without replacement (all keys if fewer)."""
    return (keys.select(key).distinct()
                .orderBy(hash_order(key, seed), F.col(key)).limit(n))


def uniform_from_hash(key: str | Column, seed: int) -> Column:
    """A value in [0, 1) derived from ``md5(seed:key)``."""
    h = F.conv(F.substring(hash_order(key, seed), 1, 13), 16, 10).cast("double")
    return h / F.lit(float(16 ** 13))
