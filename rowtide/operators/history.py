"""Version history, point-in-time snapshots and change log compaction for the user table.

Each function takes an arrival-order replay, which must retain the columns named in that function's docstring.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import instant
from rowtide.operators.replay import (
    CREATES_ROW,
    EFFECTIVE_CONDITION,
    WRITES_ROW_CONDITION,
    Replay,
)
from rowtide.operators.timeline import count, nearest_non_null


def versions(replay: Replay) -> DataFrame:
    """Return SCD Type 2 history: each user version, its ``arrived_at`` validity interval and the op that closed it."""
    return (
        replay.steps.where(EFFECTIVE_CONDITION)
        .look_both_ways(
            back={"earlier": count(WRITES_ROW_CONDITION)},
            ahead={"closing": nearest_non_null("struct(arrived_at, op)")},
        )
        .where(WRITES_ROW_CONDITION)
        .rows.selectExpr(
            "user_id",
            "earlier + 1 AS version_no",
            "name",
            "arrived_at AS valid_from",
            "closing.arrived_at AS valid_to",
            "closing.op AS closed_by",
        )
    )


def build_snapshots(replay: Replay, snapshot_times: Sequence[datetime]) -> DataFrame:
    """Build all snapshots in one pass, each from the changes with ``arrived_at`` before its ``as_of`` time."""
    states = [
        F.struct(
            F.expr(as_of).alias("as_of"),
            replay.row_after(f"arrived_at < {as_of}").alias("row"),
        )
        for as_of in dict.fromkeys(map(instant, snapshot_times))
    ]
    return (
        replay.per_user(F.array(*states).alias("states"))
        .selectExpr("user_id", "inline_outer(states)")
        .where("row IS NOT NULL")
        .select("as_of", "user_id", "row.*")
    )


def compute_rollback_changes(replay: Replay, as_of: datetime) -> DataFrame:
    """Return the actions that restore the final table to the state built from changes with ``arrived_at < as_of``."""
    states = replay.per_user(
        replay.row_after().alias("old"),
        replay.row_after(f"arrived_at < {instant(as_of)}").alias("new"),
    )
    return _classify_transitions(states, "user_id")


def compute_net_changes(replay: Replay) -> DataFrame:
    """Return one net action per user and ``batch_id``, omitting rows that end the batch unchanged."""

    def build_row_expr(step: str, created_at: str) -> str:
        fields = f"{step}.name, {step}.enriched_data, {created_at} AS created_timestamp, {step}.last_modified_timestamp"
        return f"if({step}.outcome <> 'deleted', struct({fields}), NULL)"

    steps = (
        replay.steps.where(EFFECTIVE_CONDITION)
        .with_columns(
            this=F.struct("outcome", "name", "enriched_data", "last_modified_timestamp")
        )
        .look_back(
            previous=nearest_non_null("this"),
            born=nearest_non_null(f"if({CREATES_ROW}, created_timestamp, NULL)"),
        )
        .where("NOT stored")
    )
    before = build_row_expr("previous", "born")
    after = build_row_expr("this", f"if({CREATES_ROW}, created_timestamp, born)")
    states = steps.rows.groupBy("user_id", "batch_id").agg(
        F.expr(f"min_by({before}, seq) AS old"), F.expr(f"max_by({after}, seq) AS new")
    )
    return _classify_transitions(states, "batch_id", "user_id")


def find_minimal_changes(replay: Replay) -> DataFrame:
    """Return the ``seq`` of up to three changes per user that rebuild the final table from the same initial state."""

    def get_latest_seq(outcome: str) -> Column:
        return F.expr(f"max(if(outcome = '{outcome}', seq, NULL)) AS {outcome}")

    latest_seqs = replay.per_user(
        F.expr("any(stored) AS existed"),
        get_latest_seq("deleted"),
        get_latest_seq("inserted"),
        get_latest_seq("updated"),
    )
    exists_at_end = "(deleted IS NULL OR inserted > deleted)"
    required_seqs = (
        "if(existed, deleted, NULL)",
        f"if({exists_at_end}, inserted, NULL)",
        f"if({exists_at_end} AND (inserted IS NULL OR updated > inserted), updated, NULL)",
    )
    return latest_seqs.selectExpr(
        f"explode(array({', '.join(required_seqs)})) AS seq"
    ).where("seq IS NOT NULL")


def _classify_transitions(states: DataFrame, *keys: str) -> DataFrame:
    """Return the ``action`` and new values for each row where ``old`` and ``new`` differ."""
    action = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'replace' END AS action"
    return states.where("NOT old <=> new").selectExpr(*keys, action, "new.*")
