"""Monitoring jobs for the feed and the sink: change rates, bursts and alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.caching import cached
from rowtide.functions.rules import IS_KNOWN_OP
from rowtide.functions.times import effective_event_time, to_micros
from rowtide.location import Location
from rowtide.operators import sink_health
from rowtide.operators.changes import filter_keyed_changes
from rowtide.sinks.tables import AppendOnlyTable
from rowtide.streaming.job import FeedJob, Step

_RATES_SCHEMA = "window_start timestamp, creates bigint, updates bigint, deletes bigint, other_ops bigint"
_OP_CONDITIONS = {
    "creates": "op = 'c'",
    "updates": "op = 'u'",
    "deletes": "op = 'd'",
    "other_ops": f"NOT {IS_KNOWN_OP}",
}
_BURSTS_SCHEMA = "user_id string, started_at timestamp, ended_at timestamp, changes bigint, created_and_deleted boolean"
_ALERTS_SCHEMA = "attempt_id bigint, alert string, writer string, raised_at timestamp"


class WindowCounts(AppendOnlyTable):
    """Per-window counts, appended for each load and summed on read."""

    def __init__(self, location: Location):
        if not all(name.startswith("load=") for name in location.names()):
            raise ValueError(
                f"{location.path} holds another kind of table; use a new folder and a new checkpoint"
            )
        super().__init__(location, _RATES_SCHEMA)

    def read(self, load_id: str | None = None) -> DataFrame:
        return (
            super()
            .read(load_id)
            .groupBy("window_start")
            .agg(*(F.sum(name).alias(name) for name in _OP_CONDITIONS))
        )


class ChangeRateMonitor(FeedJob):
    """Maintains a table of change counts by operation type over sliding event-time windows.

    Each micro-batch appends its counts as plain Parquet, so late and out-of-order changes are always counted.
    """

    def __init__(
        self,
        rates: Location,
        checkpoint: Location,
        duration: str = "5 minutes",
        slide: str = "1 minute",
    ):
        super().__init__(checkpoint)
        self.rates = WindowCounts(rates)
        self._window = F.window("happened_at", duration, slide)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("seq", "op", effective_event_time().alias("happened_at"))

    def process_new(self, batch_df: DataFrame, size: int, step: Step) -> None:
        aggs = (
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in _OP_CONDITIONS.items()
        )
        counts = (
            batch_df.distinct()
            .groupBy(self._window)
            .agg(*aggs)
            .selectExpr("window.start AS window_start", *_OP_CONDITIONS)
        )
        self.rates.append(step.load_id, counts)


class ChangeBurstMonitor(FeedJob):
    """Detects bursts: sessions of two or more changes to one user, with consecutive arrivals less than ``gap`` apart.

    A burst is kept in state until it ends, then appended to the ``closed`` table. Out-of-order changes could belong
    to a closed burst, so they are diverted to the ``overtaken`` table next to it.
    """

    def __init__(
        self,
        closed: Location,
        checkpoint: Location,
        gap: timedelta = timedelta(seconds=60),
    ):
        super().__init__(checkpoint, closed.parent / "overtaken")
        self.closed = AppendOnlyTable(closed, _BURSTS_SCHEMA)
        self._gap_us = to_micros(gap)
        self._open_runs = self.carried("open_runs")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_keyed_changes(stream).select("seq", "user_id", "op", "arrived_at")

    def process_new(self, batch_df: DataFrame, size: int, step: Step) -> None:
        sessions = batch_df.distinct().selectExpr(
            "user_id",
            "arrived_at AS started_at",
            "arrived_at AS ended_at",
            "1L AS changes",
            "if(op = 'c', seq, NULL) AS first_create",
            "if(op = 'd', seq, NULL) AS last_delete",
        )
        # Rows ending in the same gap-sized bucket share a session. Pre-aggregating leaves few rows even for a hot key.
        bucket = F.expr(
            f"unix_micros(ended_at) - pmod(unix_micros(ended_at), {self._gap_us})"
        )
        sessions = _merge_sessions(
            sessions.union(self._open_runs.rows(step, like=sessions)).withColumn(
                "run", bucket
            )
        )
        user_window = Window.partitionBy("user_id").orderBy("ended_at")
        idle_us = F.unix_micros("started_at") - F.unix_micros(
            F.lag("ended_at").over(user_window)
        )
        flagged = sessions.withColumn("starts_run", idle_us >= self._gap_us)
        numbered = flagged.withColumn("run", F.count_if("starts_run").over(user_window))

        now_us = batch_df.selectExpr("max(unix_micros(arrived_at))").first()[0]
        is_closed = F.unix_micros("ended_at") <= now_us - self._gap_us
        with cached(_merge_sessions(numbered)) as sessions:
            self.closed.append(step.load_id, _select_bursts(sessions.where(is_closed)))
            self._open_runs.keep(step, sessions.where(~is_closed))

    def open_bursts(self) -> DataFrame:
        """Return the bursts still open after the stopped job's last micro-batch."""
        sessions = (step := self.flush_step()) and self._open_runs.stored_rows(step)
        return _select_bursts(sessions) if sessions else self.closed.read().limit(0)


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    aggs = (
        "min(started_at)",
        "max(ended_at)",
        "sum(changes)",
        "min(first_create)",
        "max(last_delete)",
    )
    merged = sessions.groupBy("user_id", "run").agg(*map(F.expr, aggs)).drop("run")
    return merged.toDF(
        "user_id", "started_at", "ended_at", "changes", "first_create", "last_delete"
    )


def _select_bursts(sessions: DataFrame) -> DataFrame:
    return sessions.where("changes > 1").selectExpr(
        "user_id",
        "started_at",
        "ended_at",
        "changes",
        "(first_create < last_delete) IS TRUE AS created_and_deleted",
    )


class CommitAlertMonitor(FeedJob):
    """Appends an alert when a writer fails ``max_failures`` times in a row or makes no attempt for over ``max_idle``.

    Time is taken from the attempts, which are expected in order, so a backfill raises the same alerts as the live
    job. Out-of-order attempts are diverted to the ``overtaken`` table next to the alerts.
    """

    offset = "unix_micros(logged_at)"
    identity = "attempt_id"

    def __init__(
        self,
        alerts: Location,
        checkpoint: Location,
        max_failures: int = 3,
        max_idle: timedelta = timedelta(minutes=3),
    ):
        super().__init__(checkpoint, alerts.parent / "overtaken")
        self.alerts = AppendOnlyTable(alerts, _ALERTS_SCHEMA)
        self._failures = max_failures
        self._silence = max_idle
        self._last_attempts = self.carried("last_attempts")

    def prepare(self, stream: DataFrame) -> DataFrame:
        attempts = stream.select("attempt_id", "writer", "logged_at", "status")
        return attempts.withColumns({"is_new": F.lit(True), "was_silent": F.lit(False)})

    def process_new(self, batch_df: DataFrame, size: int, step: Step) -> None:
        attempts = batch_df.union(self._last_attempts.rows(step, like=batch_df))
        size, now_us = attempts.selectExpr(
            "count(*)", "max(unix_micros(logged_at))"
        ).first()
        self._raise_alerts(
            sink_health.with_alert_state(
                attempts, now_us, self._failures, self._silence, size
            ),
            step,
        )

    def _raise_alerts(self, alert_states: DataFrame, step: Step) -> None:
        idle_deadline = (
            f"timestamp_micros(unix_micros(logged_at) + {to_micros(self._silence)})"
        )
        alerts_expr = f"""inline(array(
            struct('failing' AS alert, logged_at AS raised_at, failing AND is_new AS is_due),
            struct('silent' AS alert, {idle_deadline} AS raised_at, silent AND NOT was_silent AS is_due)))"""
        with cached(alert_states):
            triggered = alert_states.selectExpr(
                "attempt_id", "writer", alerts_expr
            ).where("is_due")
            self.alerts.append(
                step.load_id,
                triggered.select("attempt_id", "alert", "writer", "raised_at"),
            )
            retained_attempts = alert_states.where("still_matters").selectExpr(
                "attempt_id",
                "writer",
                "logged_at",
                "status",
                "false AS is_new",
                "silent AS was_silent",
            )
            self._last_attempts.keep(step, retained_attempts)
