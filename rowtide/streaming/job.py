"""Base classes and state management for the streaming jobs.

Spark's stateful operators process each key in a single task and drop rows behind the watermark. Most jobs here cannot
accept either limitation, so they run batch operators on each micro-batch and persist pending state for the next one in
small tables under their checkpoint directory.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.caching import cached
from rowtide.location import Location, is_local_mode
from rowtide.operators.skew import broadcast_if_small
from rowtide.session import configured
from rowtide.sinks.tables import AppendOnlyTable
from rowtide.sources.playback import Playback

logger = logging.getLogger(__name__)

EVERY_MINUTE_TRIGGER = {"processingTime": "60 seconds"}
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

_DEDUP_COLUMNS = ["_partition", "_offset", "_identity", "_subject"]


@dataclass(frozen=True)
class Step:
    """Identifies a micro-batch or the flush after one. A step retried after a restart keeps the same identity."""

    query_id: str
    batch_number: int
    is_flush: bool = False

    @property
    def number(self) -> int:
        return 2 * self.batch_number + self.is_flush

    @property
    def load_id(self) -> str:
        """Load ID prefixed with the query ID, so a job with a new checkpoint never mistakes old loads for its own."""
        return f"{self.query_id}-{self.batch_number:010d}{'-flush' if self.is_flush else ''}"


class StateTable:
    """State persisted between steps. Each step reads the latest snapshot from an earlier step, so retries are safe."""

    def __init__(self, location: Location):
        self._location = location
        self._written: list[Location] = []

    def rows(self, step: Step, like: DataFrame) -> DataFrame:
        """Read the previous snapshot with the schema of ``like``, or return an empty DataFrame if there is none."""
        snapshot = self._left_before(step)
        return snapshot.read(like.schema) if snapshot else like.limit(0)

    def stored_rows(self, step: Step) -> DataFrame | None:
        """Read the previous snapshot with its stored schema, or return ``None`` if there is none."""
        snapshot = self._left_before(step)
        return snapshot.spark.read.parquet(snapshot.path) if snapshot else None

    def value(self, step: Step, default: Any = None) -> Any:
        snapshot = self._left_before(step)
        return snapshot.read_json() if snapshot else default

    def keep(self, step: Step, state: Any) -> None:
        """Save a DataFrame or a small JSON-serializable value as this step's snapshot."""
        snapshot = self._place(step)
        if snapshot.exists():
            return
        if isinstance(state, DataFrame):
            snapshot.publish(state)
        else:
            snapshot.publish_json(state)
        self._written.append(snapshot)
        if len(self._written) > 2:
            self._written.pop(0).discard()

    def settle(self, step: Step, df: DataFrame) -> DataFrame:
        """Save ``df`` and read it back. A retried step gets the rows saved by its first attempt."""
        self.keep(step, df)
        return self._place(step).read(df.schema)

    def _place(self, step: Step) -> Location:
        return self._location / f"{step.number:012d}"

    def _left_before(self, step: Step) -> Location | None:
        earlier = [name for name in self._location.names() if int(name) < step.number]
        return self._location / earlier[-1] if earlier else None


class StreamingJob(ABC):
    """A streaming query that passes each micro-batch to :meth:`process`. A batch may be retried after a restart."""

    def __init__(self, checkpoint: Location):
        self.checkpoint = checkpoint
        self.progress = checkpoint / "progress"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that belong in the streaming plan."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, step: Step) -> None:
        """Process a micro-batch and write its output. Implementations must be idempotent."""

    def start(
        self, stream: DataFrame, trigger: Mapping[str, Any] = EVERY_MINUTE_TRIGGER
    ) -> StreamingQuery:
        writer = (
            self.prepare(stream)
            .writeStream.foreachBatch(
                lambda df, batch_number: self.process(
                    df, Step(self._query_id(), batch_number)
                )
            )
            .option("checkpointLocation", self.progress.path)
            .trigger(**trigger)
        )
        spark, settings = stream.sparkSession, {}
        if is_local_mode(spark):
            # Each shuffle partition adds a task to every micro-batch, and Spark's default is sized for a cluster.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        with configured(spark, settings):
            return writer.start()

    def run(
        self, stream: DataFrame, trigger: Mapping[str, Any] = EVERY_MINUTE_TRIGGER
    ) -> None:
        """Process the stream until the query terminates, then flush any buffered rows."""
        self.start(stream, trigger).awaitTermination()
        self.flush()

    def flush(self) -> None:
        """Emit any rows buffered while waiting for more input. Call this only after the job has stopped."""

    def catch_up(self, stream: DataFrame) -> None:
        """Process all currently available data, then stop."""
        self.start(stream, AVAILABLE_NOW_TRIGGER).awaitTermination()

    def follow(self, playback: Playback) -> None:
        """Catch up after each delivery. The job stops between deliveries, so it relies only on checkpointed state."""
        for _ in playback.deliveries():
            self.catch_up(playback.stream())

    def carried(self, name: str) -> StateTable:
        return StateTable(self.checkpoint / "carried" / name)

    def flush_step(self) -> Step | None:
        """Return the flush step that follows a stopped job's last micro-batch, or ``None`` if no batch has run."""
        planned, committed = (
            max(map(int, (self.progress / log).names()), default=None)
            for log in ("offsets", "commits")
        )
        if planned != committed:
            raise RuntimeError(
                "the last batch is unfinished; let the job catch up before flushing it"
            )
        return (
            None
            if committed is None
            else Step(self._query_id(), committed, is_flush=True)
        )

    def _query_id(self) -> str:
        return (self.progress / "metadata").read_json()["id"]


class FeedJob(StreamingJob):
    """Base job for a feed whose ``offset`` increases within each ``partition``, but which may have duplicate or late rows.

    A row is dropped only if an earlier micro-batch stored its deduplication key. The lookup is needed only for rows at
    or below their partition's high-water mark, and reads only the batches that reached those offsets. Duplicates
    within a micro-batch are left to the operators, which drop them in a shuffle they need anyway.

    A new row is out of order (*overtaken*) if a later row with the same ``subject`` has already been processed.
    Order-sensitive jobs specify a table to divert these rows to. Other jobs process them normally.
    """

    offset = "seq"
    partition = "0L"
    # ``identity`` distinguishes rows with the same offset; ``subject`` is the key within which order matters.
    identity = "0L"
    subject = "0L"

    def __init__(
        self, checkpoint: Location, out_of_order_location: Location | None = None
    ):
        super().__init__(checkpoint)
        self.overtaken = out_of_order_location and AppendOnlyTable(
            out_of_order_location
        )
        self._read_marks = self.carried("read_marks")
        self._seen = checkpoint / "seen"

    @abstractmethod
    def process_new(self, batch_df: DataFrame, size: int, step: Step) -> None:
        """Like :meth:`process`, but for the ``size`` new rows, which are cached. Never called with an empty batch."""

    def admit_overtaken(self, out_of_order: DataFrame, step: Step) -> DataFrame:
        """Handle out-of-order rows and return those that should still be processed."""
        if self.overtaken is None:
            return out_of_order
        self.overtaken.append(
            step.load_id,
            out_of_order.distinct().withColumn("reason", F.lit("overtaken")),
        )
        return out_of_order.limit(0)

    def process(self, batch_df: DataFrame, step: Step) -> None:
        max_offsets = dict(self._read_marks.value(step, []))
        with cached(batch_df):
            bounds = (
                F.expr(f"min({self.offset}) AS start"),
                F.expr(f"max({self.offset}) AS end"),
            )
            partitions = (
                batch_df.groupBy(F.expr(f"{self.partition} AS id"))
                .agg(F.expr("count(*) AS size"), *bounds)
                .collect()
            )
            if not partitions:
                return
            size = sum(p.size for p in partitions)
            if overlap_starts := [
                p.start
                for p in partitions
                if p.id in max_offsets and p.start <= max_offsets[p.id]
            ]:
                self._process_unseen(
                    batch_df, size, self._seen_from(min(overlap_starts), step), step
                )
            else:
                self.process_new(batch_df, size, step)

            if not (
                seen_keys_dir := self._seen
                / f"{step.number:012d}_{max(p.end for p in partitions)}"
            ).exists():
                seen_keys_dir.publish(batch_df.selectExpr(*self._identities()))
            max_offsets.update(
                (p.id, max(p.end, max_offsets.get(p.id, p.end))) for p in partitions
            )
            self._read_marks.keep(step, sorted(max_offsets.items()))

    def _identities(self) -> list[str]:
        exprs = (
            self.partition,
            self.offset,
            self.identity,
            f"xxhash64({self.subject})",
        )
        return [f"{expr} AS {name}" for expr, name in zip(exprs, _DEDUP_COLUMNS)]

    def _seen_from(self, offset: int, step: Step) -> DataFrame:
        """Read the deduplication keys stored by earlier steps, starting at ``offset``."""
        batches = {
            name: [int(number) for number in name.split("_")]
            for name in self._seen.names()
        }
        overlapping = [
            name
            for name, (number, end) in batches.items()
            if number < step.number and end >= offset
        ]
        reader = self._seen.spark.read.schema(
            ", ".join(f"{name} bigint" for name in _DEDUP_COLUMNS)
        )
        return reader.parquet(
            *((self._seen / name).path for name in overlapping)
        ).where(F.col("_offset") >= offset)

    def _process_unseen(
        self, batch_df: DataFrame, size: int, seen_keys: DataFrame, step: Step
    ) -> None:
        max_offsets = seen_keys.groupBy("_partition", "_subject").agg(
            F.max("_offset").alias("_reached")
        )
        unseen = (
            batch_df.selectExpr("*", *self._identities())
            .dropDuplicates(_DEDUP_COLUMNS[:3])
            .join(seen_keys, _DEDUP_COLUMNS[:3], "left_anti")
            .join(
                broadcast_if_small(max_offsets, max_offsets.count()),
                ["_partition", "_subject"],
                "left",
            )
            .selectExpr(*batch_df.columns, "(_offset < _reached) IS TRUE AS _overtaken")
        )
        with cached(unseen):
            n_unseen, n_out_of_order = unseen.selectExpr(
                "count(*)", "count_if(_overtaken)"
            ).first()
            logger.warning(
                "%s: dropped %d rows as copies; %d overtaken",
                step.load_id,
                size - n_unseen,
                n_out_of_order,
            )
            new_rows = unseen.where("NOT _overtaken").drop("_overtaken")
            if n_out_of_order:
                new_rows = new_rows.unionByName(
                    self.admit_overtaken(
                        unseen.where("_overtaken").drop("_overtaken"), step
                    )
                )
            if size := new_rows.count():
                self.process_new(new_rows, size, step)
