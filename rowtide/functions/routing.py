"""Hash partitioning of record keys across topic partitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hash(key: str) -> Column:
    """Return Java's string hash, which JVM producers partition by. Spark's ``hash`` would pick different partitions."""
    return F.expr(f"bigint(java_method('java.util.Objects', 'hashCode', {key}))")


def partition_for(key: str, num_partitions: int) -> Column:
    """Return ``abs(hash) % num_partitions``, using 64 bits so ``abs`` cannot overflow on the minimum 32-bit hash."""
    if num_partitions < 1:
        raise ValueError("a topic needs at least one partition")
    return F.abs(key_hash(key)) % num_partitions
