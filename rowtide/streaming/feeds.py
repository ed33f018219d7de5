"""Streaming jobs that deduplicate, reorder and enrich the decoded change feed.

Jobs that depend on delivery order divert out-of-order rows to an ``overtaken`` table next to their output.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.caching import cached
from rowtide.functions.times import to_micros
from rowtide.location import Location
from rowtide.operators import enrichment, ordering
from rowtide.operators.changes import filter_keyed_changes
from rowtide.operators.replay import TOMBSTONE_COLUMN
from rowtide.operators.skew import broadcast_if_small
from rowtide.operators.timeline import Timeline, count, greatest
from rowtide.schemas import USER_CHANGES_SCHEMA
from rowtide.sinks.keyed_table import KeyedTable
from rowtide.sinks.tables import AppendOnlyTable
from rowtide.sources.prefetch import PrefetchedLookup
from rowtide.streaming.job import FeedJob, Step

TEN_MINUTES = timedelta(minutes=10)

_KEYED_CHANGES_SCHEMA = f"{USER_CHANGES_SCHEMA}, user_id string"


class ResendDeduplicator(FeedJob):
    """Appends changes to ``clean``, dropping those whose content recently arrived at a different offset."""

    def __init__(
        self,
        clean: Location,
        checkpoint: Location,
        dedup_window: timedelta = TEN_MINUTES,
    ):
        super().__init__(checkpoint, clean.parent / "overtaken")
        self.clean = AppendOnlyTable(clean, USER_CHANGES_SCHEMA)
        self._within = dedup_window
        self._recent = self.carried("recent")

    def process_new(self, batch_df: DataFrame, size: int, step: Step) -> None:
        recent = self._recent.rows(step, like=batch_df)
        combined = batch_df.withColumn("is_new", F.lit(True)).union(
            recent.withColumn("is_new", F.lit(False))
        )
        size, is_recent = _get_count_and_recency_condition(combined, self._within)
        flagged = ordering.mark_resends(combined, self._within, size)
        self.clean.append(
            step.load_id,
            flagged.where("is_new AND NOT is_resend").select(*batch_df.columns),
        )
        self._recent.keep(step, combined.where(is_recent).drop("is_new"))


class LateCreateMatcher(FeedJob):
    """Buffers updates and deletes that precede their user's create, and appends them to ``retries`` once it arrives."""

    def __init__(
        self, retries: Location, checkpoint: Location, max_wait: timedelta = TEN_MINUTES
    ):
        super().__init__(checkpoint, retries.parent / "overtaken")
        self.retries = AppendOnlyTable(
            retries, f"{_KEYED_CHANGES_SCHEMA}, create_seq bigint, waited_ms bigint"
        )
        self._patience = max_wait
        self._waiting = self.carried("waiting")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_keyed_changes(stream).where("event_ms <> 0")

    def process_new(self, batch_df: DataFrame, size: int, step: Step) -> None:
        changes = batch_df.union(self._waiting.rows(step, like=batch_df))
        size, is_recent = _get_count_and_recency_condition(changes, self._patience)
        projected = changes.select("seq", "user_id", "op", "event_ms", "arrived_at")
        with cached(
            ordering.find_overtaking_candidates(projected, self._patience, size)
        ) as candidates:
            matches = ordering.find_first_overtaken_create(candidates, self._patience)
            matched = changes.join(
                broadcast_if_small(matches, candidates.count()), "seq"
            )
            self.retries.append(step.load_id, matched.distinct())

        recent = changes.where(f"op IN ('u', 'd') AND {is_recent}").distinct()
        self._waiting.keep(
            step, recent.join(self.retries.read(step.load_id), "seq", "left_anti")
        )


class EventTimeReorderer(FeedJob):
    """Emits each user's changes in event-time order and diverts late arrivals.

    The watermark is the maximum event time over all earlier ``batch_id`` values, minus the allowed lateness. Changes
    behind the watermark go to ``late``. The rest are buffered until the watermark reaches them or :meth:`flush` is
    called, then appended to ``ordered`` with a per-user sequence number, ``release_pos``.
    """

    def __init__(
        self,
        ordered: Location,
        late: Location,
        checkpoint: Location,
        lateness_ms: int = ordering.ALLOWED_DISORDER_MS,
    ):
        super().__init__(checkpoint, late.parent / "overtaken")
        self.ordered = AppendOnlyTable(
            ordered, f"{_KEYED_CHANGES_SCHEMA}, release_pos bigint"
        )
        self.late = AppendOnlyTable(late, _KEYED_CHANGES_SCHEMA)
        self._disorder_ms = lateness_ms
        self._held = self.carried("held")
        self._clock = self.carried("clock")
        self._positions = KeyedTable(
            checkpoint / "positions", schema="user_id string, released bigint"
        )
        self._positions.create_if_missing()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_keyed_changes(stream).fillna(0, ["event_ms"])

    def process_new(self, batch_df: DataFrame, size: int, step: Step) -> None:
        # Restore the maximum event time of the last batch_id, which may be incomplete, and of all earlier batches.
        event_times = batch_df.select("batch_id", "event_ms")
        for batch_id, event_ms in self._clock.value(step, []):
            event_times = event_times.union(
                batch_df.sparkSession.range(1).select(F.lit(batch_id), F.lit(event_ms))
            )

        with cached(ordering.event_time_by_batch(event_times)) as batches:
            batch_count, last = batches.selectExpr(
                "count(*)", "max(struct(batch_id, newest, newest_before))"
            ).first()
            is_late = f"(event_ms < newest_before - {self._disorder_ms}) IS TRUE"
            joined = batch_df.join(broadcast_if_small(batches, batch_count), "batch_id")
            self.late.append(
                step.load_id, joined.where(is_late).select(*batch_df.columns).distinct()
            )

            pending = (
                joined.where(f"NOT {is_late}")
                .select(*batch_df.columns)
                .union(self._held.rows(step, like=batch_df))
            )
            is_ready = (
                "false"
                if last.newest_before is None
                else f"event_ms <= {last.newest_before - self._disorder_ms}"
            )
            self._held.keep(step, pending.where(f"NOT {is_ready}"))
            self._release(pending.where(is_ready), step)
        self._clock.keep(
            step,
            [[last.batch_id - 1, last.newest_before], [last.batch_id, last.newest]],
        )

    def flush(self) -> None:
        """Emit all buffered changes. Call this only after the feed has ended and the job has stopped."""
        if (step := self.flush_step()) and (buffered := self._held.stored_rows(step)):
            self._release(buffered, step)
            self._held.keep(step, buffered.limit(0))

    def _release(self, ready: DataFrame, step: Step) -> None:
        if self._positions.has_load(step.load_id):
            return
        size = ready.count()
        with self._positions.transaction(step.load_id) as transaction:
            # The row with a user's running count has a null event time, so it sorts before that user's changes.
            combined = ready.unionByName(
                transaction.rows_for(ready.select("user_id"), size),
                allowMissingColumns=True,
            )
            numbered = (
                Timeline.of(
                    combined,
                    ["user_id"],
                    ["event_ms", "seq"],
                    drop_copies=True,
                    sample_from=ready,
                    size=size,
                )
                .look_back(
                    released_before=greatest("released"), ahead=count("seq IS NOT NULL")
                )
                .where("seq IS NOT NULL")
                .rows.selectExpr(
                    *ready.columns,
                    "coalesce(released_before, 0) + ahead + 1 AS release_pos",
                )
            )
            self.ordered.append(step.load_id, numbered)
            positions = (
                self.ordered.read(step.load_id)
                .groupBy("user_id")
                .agg(F.max("release_pos").alias("released"))
            )
            transaction.stage(positions.withColumn(TOMBSTONE_COLUMN, F.lit(False)))
            transaction.commit()


class PrefetchEnricher(FeedJob):
    """Appends changes to ``enriched`` with lookup data as of the last full hour and a staleness flag.

    Hourly lookup refreshes are picked up without a restart. Delivery order does not matter.
    """

    def __init__(
        self,
        read_lookup: Callable[[], DataFrame],
        enriched: Location,
        checkpoint: Location,
    ):
        super().__init__(checkpoint)
        self.enriched = AppendOnlyTable(
            enriched, f"{_KEYED_CHANGES_SCHEMA}, enriched_data string, stale boolean"
        )
        self._lookup = PrefetchedLookup(read_lookup, checkpoint / "lookup")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_keyed_changes(stream)

    def process_new(self, batch_df: DataFrame, size: int, step: Step) -> None:
        with self._lookup.versions_for(batch_df, size) as versions:
            self.enriched.append(
                step.load_id, enrichment.enrich_from_prefetch(batch_df, versions, size)
            )


def _get_count_and_recency_condition(
    changes: DataFrame, max_age: timedelta
) -> tuple[int, str]:
    """Return the row count and a SQL predicate for changes that arrived within ``max_age`` of the latest arrival."""
    size, now_us = changes.selectExpr(
        "count(*)", "unix_micros(max(arrived_at))"
    ).first()
    return size, f"unix_micros(arrived_at) >= {now_us - to_micros(max_age)}"
