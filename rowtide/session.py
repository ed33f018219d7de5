"""Spark session setup and library settings, which are standard Spark configuration properties."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer setting that can be overridden with ``--conf`` or ``spark.conf.set``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A key is hot, and is split across tasks, if it reaches both this row count and this percentage of the rows per task.
HOT_KEY_ROWS = IntSetting("spark.rowtide.hotKeyRows", 100_000)
HOT_KEY_PERCENT = IntSetting("spark.rowtide.hotKeyPercent", 100)
# Maximum number of fixed-width rows (hashes, positions) to broadcast; larger inputs use a shuffle join.
BROADCAST_ROWS = IntSetting("spark.rowtide.broadcastRows", 2_000_000)
# Target number of rows per bucket in a keyed Parquet table.
BUCKET_ROWS = IntSetting("spark.rowtide.bucketRows", 2_000_000)
# Target number of rows per core in each batch when replaying a stored table as a stream.
DELIVERY_ROWS_PER_CORE = IntSetting("spark.rowtide.deliveryRowsPerCore", 2_000_000)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply settings within a ``with`` block, skipping any that are already set on the session.

    The changes are visible to other threads, so use this only for settings that a query copies at startup.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def build_session(
    app_name: str = "rowtide", master: str | None = None, **conf: str
) -> SparkSession:
    """Get or create a session tuned for the jobs. They also run in any other session, regardless of time zone."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            # Most partitioned outputs have few partitions, so keeping a writer open for each avoids a sort.
            "spark.sql.maxConcurrentOutputFileWriters": "4",
            # The default codegen cache is too small for one micro-batch, so each would recompile all its classes.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **conf,
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()
