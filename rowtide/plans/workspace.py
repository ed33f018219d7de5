"""Job registration and access to a job's input tables and output directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rowtide.location import Location, create_scratch_location
from rowtide.operators.skew import repartition_if_few_files
from rowtide.sinks.tables import VersionedTable
from rowtide.sources.playback import Playback
from rowtide.sources.stored import open_table

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {}

# SQL expression that defines each feed's arrival order.
_ARRIVAL_ORDER_BY_TABLE = {
    "user_changes": "seq",
    "change_topic": "unix_micros(appended_at)",
    "evolving_topic": "delivery_no",
    "sink_metrics": "unix_micros(logged_at)",
}


def job(func: Job) -> Job:
    """Register a function as a command-line job under its own name."""
    JOBS[func.__name__] = func
    return func


class Workspace:
    """Provides access to a job's input tables in ``data_dir`` and its output in ``out_dir``.

    ``data_dir`` may be a comma-separated list of directories, such as an upstream job's output followed by the base
    tables. Without ``out_dir``, output goes to a new scratch directory that lasts only as long as the Spark application.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self._spark = spark
        self._data = [Location(spark, path) for path in str(data_dir).split(",")]
        self._out_dir = out_dir

    @cached_property
    def out(self) -> Location:
        return (
            create_scratch_location(self._spark)
            if self._out_dir is None
            else Location(self._spark, self._out_dir)
        )

    @property
    def checkpoint(self) -> Location:
        return self.out / "checkpoint"

    def table(self, name: str) -> DataFrame:
        return open_table(name, self._data)

    def texts(self, name: str) -> DataFrame:
        """Read a table for text parsing, repartitioning it for parallelism if it has few files."""
        return repartition_if_few_files(self.table(name))

    def playback(self, name: str) -> Playback:
        """Return a source that replays a stored feed as a stream in arrival order."""
        return Playback(
            self.table(name), _ARRIVAL_ORDER_BY_TABLE[name], self.out / "playback"
        )

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite an output table and return a DataFrame of the written data."""
        return VersionedTable(self.out / name, partition_by).replace(df)
