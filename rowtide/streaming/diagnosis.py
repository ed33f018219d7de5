"""A sync job that records diagnostics for failed writes, to help debug producers that send changes out of order."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.location import Location
from rowtide.operators.timeline import Timeline, greatest
from rowtide.sinks.loader import Load, Loader
from rowtide.streaming.job import Step
from rowtide.streaming.sync import ChangeSync

_FAILED_WRITES_SCHEMA = "seq bigint, batch_id bigint, user_id string, failure string, newer_seq bigint, behind_ms bigint"
_FAILURE_TYPE_EXPR = """CASE WHEN reason IS NULL OR reason IN ('bad_op', defect) THEN reason
                   WHEN violation IS NOT NULL THEN 'limit'
                   ELSE 'duplicate_key' END AS failure"""


class DiagnosticSync(ChangeSync):
    """Appends each failed change to the ``failed_writes`` table, with its ``failure`` type.

    ``newer_seq`` identifies the user's latest change that succeeded earlier in the same ``batch_id`` despite having a
    later event time, and ``behind_ms`` is the event-time difference. Both are null if there is no such change.
    """

    def __init__(self, loader: Loader, checkpoint: Location):
        super().__init__(loader, checkpoint)
        self.findings = loader.report("failed_writes", _FAILED_WRITES_SCHEMA)
        self._newest = self.carried("newest_successes")

    def load(self, changes: DataFrame, size: int, step: Step) -> Load:
        diagnose = partial(self._diagnose, size=size, step=step)
        return replace(
            super().load(changes, size, step),
            keep=("batch_id", "event_ms"),
            on_outcomes=diagnose,
        )

    def _diagnose(self, outcomes: DataFrame, size: int, step: Step) -> None:
        changes = outcomes.where("user_id IS NOT NULL").selectExpr(
            "user_id",
            "batch_id",
            "coalesce(event_ms, 0) AS event_ms",
            "seq",
            _FAILURE_TYPE_EXPR,
        )
        # A batch_id can span micro-batches, so each user's latest success in the last batch_id is kept as state.
        changes = changes.union(self._newest.rows(step, like=changes))
        success_expr = (
            "if(failure IS NULL, struct(event_ms, ~seq AS earliness, seq), NULL)"
        )
        failed_writes = (
            Timeline.of(changes, ["user_id", "batch_id"], ["seq"], size=size)
            .look_back(newest=greatest(success_expr))
            .where("failure IS NOT NULL")
            .rows.withColumn(
                "newer", F.expr("if(newest.event_ms > event_ms, newest, NULL)")
            )
            .withColumns(
                {
                    "newer_seq": F.col("newer.seq"),
                    "behind_ms": F.try_subtract("newer.event_ms", "event_ms"),
                }
            )
        )
        self.findings.append(
            step.load_id, failed_writes.select(*self.findings.schema.names)
        )

        last_batch_id = changes.agg(F.max("batch_id")).first()[0]
        last_batch_successes = changes.where(
            (F.col("batch_id") == last_batch_id) & F.isnull("failure")
        )
        latest = last_batch_successes.groupBy("user_id", "batch_id").agg(
            F.expr(f"max({success_expr}) AS newest")
        )
        self._newest.keep(
            step, latest.select("user_id", "batch_id", "newest.event_ms", "newest.seq")
        )
