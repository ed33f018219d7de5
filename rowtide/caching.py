"""Context manager for scoped DataFrame caching."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from rowtide.session import configured

# These caches are too short-lived for compression to pay off, and AQE should size their partitions as usual.
_CACHE_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse and unpersist it on exit. Lineage is preserved, so lost blocks are recomputed."""
    with configured(df.sparkSession, _CACHE_SETTINGS):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
