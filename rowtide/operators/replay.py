"""Apply an ordered log of creates, updates and deletes to a keyed table, by default the user table.

This is not last-write-wins: an update never inserts and preserves the creation time, and a create for an existing
user is rejected. No iteration is needed, though. A user exists if and only if the most recent valid create or
delete is a create, so one window determines every change's outcome and one aggregation produces the final rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions import rules
from rowtide.operators.layout import USER_LAYOUT, TableLayout
from rowtide.operators.timeline import Timeline, nearest_non_null

# Predicates on a step's outcome. A user's row in the initial table is its first step, with the outcome 'stored'.
CREATES_ROW = "outcome IN ('stored', 'inserted')"
WRITES_ROW_CONDITION = "outcome IN ('stored', 'inserted', 'updated')"
MODIFIES_TABLE_CONDITION = "outcome IN ('inserted', 'updated', 'deleted')"
EFFECTIVE_CONDITION = "outcome NOT IN ('ignored', 'rejected')"

OUTCOMES = ("inserted", "updated", "deleted", "ignored", "rejected")

# The column that marks a key as deleted in a delta.
TOMBSTONE_COLUMN = "_removed"


def get_optional_columns(
    table: DataFrame, layout: TableLayout = USER_LAYOUT
) -> tuple[str, ...]:
    """Return the table's columns that are not part of its base layout."""
    return tuple(column for column in table.columns if column not in layout.columns)


def build_change_timeline(
    changes: DataFrame,
    table: DataFrame,
    order_by: Sequence[str],
    keep: Sequence[str] = (),
    size: int | None = None,
    layout: TableLayout = USER_LAYOUT,
) -> Timeline:
    """Build a deduplicated timeline of each user's stored row followed by its changes, sorted by ``order_by``.

    ``changes`` must be flattened and enriched, and ``keep`` lists extra columns to pass through. Two columns are
    optional. ``defect`` is the reason a change was rejected upstream. ``patch`` has a field for each optional
    column of the table: null to leave it unchanged, or ``struct<value>`` to set it.
    """
    if "defect" not in changes.columns:
        changes = changes.withColumn("defect", F.expr("string(NULL)"))
    patch_columns = ["patch"] if "patch" in changes.columns else []
    columns = dict.fromkeys(
        [*order_by, *keep, *patch_columns, *layout.columns, "violation", "defect"]
    )
    writes = layout.as_writes(changes).selectExpr(
        *columns, "if(defect IS NULL, op, NULL) AS op", "false AS stored"
    )

    stored_exprs = [
        *(column for column in table.columns if column in layout.columns),
        "'c' AS op",
        "true AS stored",
    ]
    if optional_columns := get_optional_columns(table, layout):
        stored_exprs.append(
            f"struct({', '.join(f'struct(`{name}` AS value) AS `{name}`' for name in optional_columns)}) AS patch"
        )

    # Stored rows have nulls in the ordering columns, so they sort first.
    steps = writes.unionByName(
        table.selectExpr(*stored_exprs), allowMissingColumns=True
    )
    return Timeline.of(
        steps, layout.key, order_by, drop_copies=True, sample_from=changes, size=size
    )


def with_outcomes(steps: Timeline, layout: TableLayout = USER_LAYOUT) -> Timeline:
    """Add ``reason`` and ``outcome`` to steps that already have the ``present`` flag."""
    return steps.with_columns(
        reason=F.coalesce("defect", rules.rejection_reason(layout.lacks_key))
    ).with_columns(
        outcome=F.when(F.col("stored"), "stored").otherwise(rules.change_outcome())
    )


@dataclass(frozen=True)
class Replay:
    """A change log applied to a table, exposing each change's outcome and the final table state."""

    steps: Timeline
    optional: tuple[str, ...] = ()
    layout: TableLayout = USER_LAYOUT

    @classmethod
    def of(
        cls,
        changes: DataFrame,
        table: DataFrame,
        order_by: Sequence[str] = ("seq",),
        keep: Sequence[str] = (),
        size: int | None = None,
        layout: TableLayout = USER_LAYOUT,
    ) -> Replay:
        """Replay ``changes`` against ``table``. See :func:`build_change_timeline` for the arguments."""
        return cls.along(
            build_change_timeline(changes, table, order_by, keep, size, layout),
            get_optional_columns(table, layout),
            layout,
        )

    @classmethod
    def along(
        cls,
        timeline: Timeline,
        optional: tuple[str, ...] = (),
        layout: TableLayout = USER_LAYOUT,
    ) -> Replay:
        exists_after = "CASE WHEN op = 'd' THEN false WHEN op = 'c' AND violation IS NULL THEN true END"
        steps = timeline.look_back(present=nearest_non_null(exists_after)).with_columns(
            present=F.expr("present IS TRUE")
        )
        return cls(with_outcomes(steps, layout), optional, layout)

    @property
    def shared(self) -> DataFrame:
        """The intermediate DataFrame to cache when computing more than one result."""
        return self.steps.frame

    def outcomes(self) -> DataFrame:
        """Return one row per change, with its ``outcome`` and, if rejected, the ``reason``."""
        return self.steps.where("NOT stored").rows

    def row_after(self, condition: str = "true") -> Column:
        """Build an aggregate for a user's row after the steps matching ``condition``, or null if it does not exist."""

        def last_value_sql(value: str, predicate: str) -> str:
            return f"max_by({value}, if(({predicate}) AND (stored OR {condition}), {self.steps.position}, NULL))"

        latest = last_value_sql(
            f"struct({', '.join(('outcome', *self.layout.updated))})",
            EFFECTIVE_CONDITION,
        )
        fields = {
            name: (
                last_value_sql(name, CREATES_ROW)
                if name in self.layout.insert_only
                else f"{latest}.{name}"
            )
            for name in self.layout.columns
            if name not in self.layout.key
        }
        for name in self.optional:
            patch = f"patch.`{name}`"
            fields[name] = last_value_sql(
                f"{patch}.value",
                f"{CREATES_ROW} OR outcome = 'updated' AND {patch} IS NOT NULL",
            )
        fields_sql = ", ".join(f"{value} AS `{name}`" for name, value in fields.items())
        return F.expr(f"if({latest}.outcome <> 'deleted', struct({fields_sql}), NULL)")

    def per_user(self, *aggregates: Column) -> DataFrame:
        """Aggregate each user's steps, excluding ignored and rejected changes."""
        return (
            self.steps.where(EFFECTIVE_CONDITION)
            .rows.groupBy(*self.layout.key)
            .agg(*aggregates)
        )

    def table(self) -> DataFrame:
        """Return the table with all changes applied."""
        return (
            self.per_user(self.row_after().alias("row"))
            .where("row IS NOT NULL")
            .select(*self.layout.key, "row.*")
        )

    def delta(self) -> DataFrame:
        """Return the net changes: the final row of each changed user, or a tombstone if it was deleted."""
        users = self.per_user(
            self.row_after().alias("row"),
            F.expr(f"any({MODIFIES_TABLE_CONDITION}) AS changed"),
            F.expr("any(stored) AS existed"),
        )
        return users.where("changed AND (existed OR row IS NOT NULL)").selectExpr(
            *self.layout.key, "row.*", f"row IS NULL AS {TOMBSTONE_COLUMN}"
        )


def count_outcomes() -> list[Column]:
    """Return aggregates for the total change count (``records``) and the count per outcome."""
    return [
        F.expr("count(*) AS records"),
        *(F.expr(f"count_if(outcome = '{name}') AS {name}") for name in OUTCOMES),
    ]
