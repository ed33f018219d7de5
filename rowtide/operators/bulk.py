"""Apply flattened changes in bulk: one operation type at a time, or all types for users with a single change."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators.changes import as_writes
from rowtide.operators.layout import USER_LAYOUT, TableLayout
from rowtide.operators.replay import (
    MODIFIES_TABLE_CONDITION,
    TOMBSTONE_COLUMN,
    Replay,
    build_change_timeline,
    get_optional_columns,
    with_outcomes,
)
from rowtide.operators.skew import salted_join
from rowtide.operators.timeline import Timeline, count, greatest
from rowtide.schemas import UPDATED_COLUMNS, USER_COLUMNS


def apply_creates(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Insert the first valid create for each user not in the table. Existing rows are unchanged."""
    return table.unionByName(
        _get_inserts(table, changes).drop("seq"), allowMissingColumns=True
    )


def apply_updates(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the latest valid update to each existing user, preserving the creation time. No rows are inserted."""
    latest_updates = (
        _get_writes_for_op(changes, "u")
        .where("violation IS NULL")
        .groupBy("user_id")
        .agg(F.max_by(F.struct(*UPDATED_COLUMNS), "seq").alias("_update"))
    )
    update_exprs = {
        column: F.coalesce(f"_update.{column}", column) for column in UPDATED_COLUMNS
    }
    return (
        table.join(latest_updates, "user_id", "left")
        .withColumns(update_exprs)
        .drop("_update")
    )


def apply_deletes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Remove users that have a delete in ``changes``."""
    return table.join(
        changes.where("op = 'd'").select("user_id").distinct(), "user_id", "left_anti"
    )


def find_rejected_creates(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Return creates that :func:`apply_creates` does not insert, with the rejection ``reason``."""
    inserted_seqs = _get_inserts(table, changes).select("seq")
    creates = _get_writes_for_op(changes, "c").selectExpr(
        *changes.columns, "coalesce(violation, 'duplicate_create') AS reason"
    )
    return creates.dropDuplicates(["seq"]).join(inserted_seqs, "seq", "left_anti")


def find_rejected_updates(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Return updates to existing users that violate a constraint, with the rejection ``reason``."""
    invalid_updates = (
        _get_writes_for_op(changes, "u")
        .where("violation IS NOT NULL")
        .selectExpr(*changes.columns, "violation AS reason")
    )
    return salted_join(
        invalid_updates.distinct(),
        table.select("user_id"),
        "user_id",
        ["seq"],
        "left_semi",
    )


def choose_lane(count_column: str) -> Column:
    """Return the processing lane for a user based on its change count."""
    return F.expr(
        f"CASE {count_column} WHEN 0 THEN 'untouched' WHEN 1 THEN 'single' ELSE 'multiple' END"
    )


def split_by_key_multiplicity(changes: DataFrame) -> DataFrame:
    """Add ``changes_in_batch`` and ``lane``, which is 'single' when a user has exactly one change in the batch."""
    timeline = Timeline.of(changes, ["user_id", "batch_id"], ["seq"], drop_copies=True)
    return timeline.over_key(changes_in_batch=count()).rows.withColumn(
        "lane", choose_lane("changes_in_batch")
    )


@dataclass(frozen=True)
class HybridReplay:
    """A :class:`Replay` with two lanes: a bulk fast path for users with one change, and ordered replay for the rest.

    The shuffle that counts each user's changes also co-locates them with the user's existing row, so the bulk
    creates, updates and deletes need no additional joins.
    """

    steps: Timeline

    @classmethod
    def of(
        cls,
        changes: DataFrame,
        table: DataFrame,
        order_by: Sequence[str],
        keep: Sequence[str] = (),
        size: int | None = None,
        layout: TableLayout = USER_LAYOUT,
    ) -> HybridReplay:
        if get_optional_columns(table):
            raise ValueError(
                "the bulk lane maintains only the plain user table; use Replay"
            )
        timeline = build_change_timeline(
            changes, table, order_by, keep, size, layout
        ).over_key(
            changes=count("NOT stored"),
            stored_creation=greatest("if(stored, created_timestamp, NULL)"),
            updated_or_deleted=greatest(
                "(op = 'd' OR op = 'u' AND violation IS NULL) IS TRUE"
            ),
        )
        return cls(
            timeline.with_columns(
                lane=choose_lane("changes"),
                present=F.expr("stored_creation IS NOT NULL"),
            )
        )

    @property
    def shared(self) -> DataFrame:
        """The DataFrame to cache, since both lanes read it."""
        return self.steps.frame

    def outcomes(self) -> DataFrame:
        return self._bulk_lane.where("NOT stored").unionByName(
            self._ordered_lane.outcomes()
        )

    def table(self) -> DataFrame:
        """Return the resulting table, with each user's ``lane``."""
        is_final_row = (
            "outcome IN ('inserted', 'updated') OR stored AND NOT updated_or_deleted"
        )
        ordered_table = self._ordered_lane.table().withColumn("lane", F.lit("multiple"))
        return (
            self._bulk_lane.where(is_final_row)
            .select(*USER_COLUMNS, "lane")
            .unionByName(ordered_table)
        )

    def delta(self) -> DataFrame:
        bulk_delta = self._bulk_lane.where(MODIFIES_TABLE_CONDITION).selectExpr(
            *USER_COLUMNS, f"outcome = 'deleted' AS {TOMBSTONE_COLUMN}"
        )
        return bulk_delta.unionByName(self._ordered_lane.delta())

    @cached_property
    def _bulk_lane(self) -> DataFrame:
        """Steps for users with at most one change. Each is a complete row: updates inherit the stored creation time."""
        steps = with_outcomes(self.steps.where("changes <= 1")).rows
        return steps.withColumn(
            "created_timestamp", F.coalesce("stored_creation", "created_timestamp")
        )

    @cached_property
    def _ordered_lane(self) -> Replay:
        return Replay.along(self.steps.where("changes > 1"))


def _get_writes_for_op(changes: DataFrame, op: str) -> DataFrame:
    return as_writes(changes.where(f"op = '{op}'"))


def _get_inserts(table: DataFrame, changes: DataFrame) -> DataFrame:
    return (
        _get_writes_for_op(changes, "c")
        .where("violation IS NULL")
        .groupBy("user_id")
        .agg(
            F.min_by(F.struct(*USER_COLUMNS[1:]), "seq").alias("row"),
            F.min("seq").alias("seq"),
        )
        .join(table, "user_id", "left_anti")
        .select("user_id", "row.*", "seq")
    )
