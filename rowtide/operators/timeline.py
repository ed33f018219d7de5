"""Skew-resistant window functions over each key's ordered rows.

A standard window sends all rows of a key to one task. A :class:`Timeline` range-partitions hot keys into slices,
evaluates the window within each slice, and merges in the other slices' partial aggregates from a summary with
one row per slice. Other keys are not split, and without hot keys the plan is a standard window. Either way the
rows are shuffled once, regardless of how many windows follow.

The first summary reads only the hot keys and required columns from the input. If more summaries are needed, the
hot rows are materialized once and all summaries are computed from that table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowtide.location import create_scratch_location
from rowtide.operators.skew import HotKeys, broadcast_left_join, find_hot_keys
from rowtide.session import HOT_KEY_ROWS


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate computed from partial results. ``merge`` takes the nearer result first, then the farther one."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    depends_on_order: bool = False
    counts_copies: bool = False


def nearest_non_null(expr: str) -> MergeableAggregate:
    """Build an aggregate that returns the non-null value nearest to the current row."""
    return MergeableAggregate(
        F.expr(expr),
        lambda column: F.last(column, ignorenulls=True),
        F.coalesce,
        depends_on_order=True,
    )


def greatest(expr: str) -> MergeableAggregate:
    return MergeableAggregate(F.expr(expr), F.max, F.greatest)


def least(expr: str) -> MergeableAggregate:
    return MergeableAggregate(F.expr(expr), F.min, F.least)


def total(expr: str) -> MergeableAggregate:
    return MergeableAggregate(
        F.expr(expr),
        F.sum,
        lambda near, far: F.zeroifnull(near) + F.zeroifnull(far),
        counts_copies=True,
    )


def count(condition: str = "true") -> MergeableAggregate:
    """Build an aggregate that counts the rows matching ``condition``."""
    return total(f"if({condition}, 1L, 0L)")


class _WindowFrame(Enum):
    BACK = auto()
    AHEAD = auto()
    ALL = auto()

    def ordered(
        self, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> WindowSpec:
        # Look ahead by sorting descending, because a frame ending at "unbounded following" takes quadratic time.
        return Window.partitionBy(*partition_by).orderBy(
            *(map(F.desc, order_by) if self is _WindowFrame.AHEAD else order_by)
        )

    def window(
        self, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> WindowSpec:
        if self is _WindowFrame.ALL:
            return Window.partitionBy(*partition_by)
        return self.ordered(partition_by, order_by).rowsBetween(
            Window.unboundedPreceding, -1
        )


@dataclass(frozen=True)
class _HotKeyRows:
    """Hot-key ``rows`` after applying ``steps`` to the ``start`` timeline. ``folds`` counts the aggregation steps."""

    rows: DataFrame
    start: Timeline | None
    steps: tuple[Callable[[Timeline], Timeline], ...] = ()
    folds: int = 0


@dataclass(frozen=True)
class Timeline:
    """Immutable view of rows partitioned by ``keys`` and sorted ascending by ``order``. Create one with :meth:`of`.

    ``position`` is a SQL expression for a row's sort key as a single comparable, non-null value.
    """

    _rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    position: str
    _hot: _HotKeyRows | None
    _has_copies: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        drop_copies: bool = False,
        sample_from: DataFrame | None = None,
        size: int | None = None,
    ) -> Timeline:
        """Build a timeline. Rows of a key that tie on ``order_by`` must be duplicates; ``drop_copies`` keeps one.

        Pass ``sample_from`` to detect hot keys from an input that is cheaper to read than ``df``. ``size`` is the
        sampled input's row count. If it is given, the input is assumed cached and hot rows are not materialized.
        """
        is_single_bigint = (
            len(order_by) == 1 and dict(df.dtypes)[order_by[0]] == "bigint"
        )
        position = (
            f"coalesce({order_by[0]}, {-(2**63)}L)"
            if is_single_bigint
            else f"struct({', '.join(order_by)})"
        )

        hot_keys = find_hot_keys(
            df if sample_from is None else sample_from, keys, order_by, size
        )
        if hot_keys and drop_copies and hot_keys.heavy_copies:
            # Duplicates cannot be split across slices, so deduplicate heavily repeated rows before the shuffle.
            df = df.dropDuplicates([*keys, *order_by])
            drop_copies = False
        timeline = cls(df, tuple(keys), tuple(order_by), position, None, drop_copies)
        if not hot_keys:
            return timeline
        start = replace(timeline, _rows=_slice(df, keys, order_by, hot_keys))
        return replace(
            start,
            _hot=_HotKeyRows(
                start._rows.where("_hot"), start if size is None else None
            ),
        )

    @property
    def sliced(self) -> bool:
        return self._hot is not None

    @cached_property
    def frame(self) -> DataFrame:
        """The rows, including internal slice columns. Cache this to reuse the computation so far."""
        return self._with_windows(self._rows, {}, _WindowFrame.BACK)

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop("_hot", "_slice") if self.sliced else self.frame

    def with_columns(self, **columns: Column) -> Timeline:
        return self._step(lambda df: df.withColumns(columns))

    def where(self, condition: str) -> Timeline:
        return self._step(lambda df: df.where(condition))

    def look_back(self, **aggs: MergeableAggregate) -> Timeline:
        """Add a column per aggregate, computed over the key's preceding rows."""
        return self._fold({_WindowFrame.BACK: aggs})

    def look_ahead(self, **aggs: MergeableAggregate) -> Timeline:
        """Add a column per aggregate, computed over the key's following rows."""
        return self._fold({_WindowFrame.AHEAD: aggs})

    def look_both_ways(
        self,
        back: Mapping[str, MergeableAggregate],
        ahead: Mapping[str, MergeableAggregate],
    ) -> Timeline:
        """Combine :meth:`look_back` and :meth:`look_ahead` using a single hot-key summary."""
        return self._fold({_WindowFrame.BACK: back, _WindowFrame.AHEAD: ahead})

    def over_key(self, **aggs: MergeableAggregate) -> Timeline:
        """Add a column per aggregate, computed over all of the key's rows. Aggregates must be order-independent."""
        return self._fold({_WindowFrame.ALL: aggs})

    def sliding(
        self, lookback: int, build_columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> DataFrame:
        """Add the window columns from ``build_columns``, which may read at most ``lookback`` preceding rows.

        Hot keys are split into overlapping blocks, each including the last ``lookback`` rows of the previous block.
        """
        if not self.sliced:
            return self.frame.withColumns(
                build_columns(_WindowFrame.BACK.ordered(self.keys, self.order))
            )
        block_size = max(HOT_KEY_ROWS.of(self._rows.sparkSession), lookback)
        block_ids = F.expr(
            f"explode(sequence(_row div {block_size}, (_row + {lookback}) div {block_size}))"
        )
        return (
            self.look_back(_row=count())
            .rows.withColumn("_block", block_ids)
            .withColumns(
                build_columns(Window.partitionBy(*self.keys, "_block").orderBy("_row"))
            )
            .where(f"_block = _row div {block_size}")
            .drop("_row", "_block")
        )

    @property
    def _partition(self) -> tuple[str, ...]:
        # Partitioning by _hot lets Spark push a filter on it below the windows.
        return (*self.keys, "_hot", "_slice") if self.sliced else self.keys

    def _step(
        self, transform: Callable[[DataFrame], DataFrame], drops_copies: bool = False
    ) -> Timeline:
        """Apply ``transform`` to both the full DataFrame and the hot-key rows."""
        hot_rows = self._hot and replace(
            self._hot,
            rows=transform(self._hot.rows),
            steps=(
                *self._hot.steps,
                lambda timeline: timeline._step(transform, drops_copies),
            ),
        )
        return replace(
            self,
            _rows=transform(self._rows),
            _hot=hot_rows,
            _has_copies=self._has_copies and not drops_copies,
        )

    def _on_stored_hot_rows(self) -> Timeline:
        """Materialize the initial hot-key rows and rebuild the timeline by reapplying its steps."""
        start = self._hot.start
        scratch = create_scratch_location(self._rows.sparkSession) / "hot_rows"
        scratch.publish(start._rows.where("_hot"))
        timeline = replace(
            start, _hot=_HotKeyRows(scratch.read(start._rows.schema), None)
        )
        return reduce(lambda acc, step: step(acc), self._hot.steps, timeline)

    def _with_windows(
        self, df: DataFrame, columns: dict[str, Column], window_frame: _WindowFrame
    ) -> DataFrame:
        """Add window columns, deduplicating if needed in the same pass over the sorted rows."""
        if not self._has_copies:
            return df.withColumns(columns) if columns else df
        previous_position = F.lag(F.expr(self.position)).over(
            window_frame.ordered(self._partition, self.order)
        )
        windowed = df.withColumns({"_previous": previous_position, **columns})
        return windowed.where(f"NOT _previous <=> {self.position}").drop("_previous")

    def _fold(
        self, aggs_by_frame: dict[_WindowFrame, Mapping[str, MergeableAggregate]]
    ) -> Timeline:
        agg_specs = [
            (name, agg, frame)
            for frame, aggs in aggs_by_frame.items()
            for name, agg in aggs.items()
        ]
        if self._has_copies and (
            len(aggs_by_frame) > 1 or any(agg.counts_copies for _, agg, _ in agg_specs)
        ):
            return self._step(
                lambda df: self._with_windows(df, {}, _WindowFrame.BACK),
                drops_copies=True,
            )._fold(aggs_by_frame)
        if self.sliced and self._hot.start and self._hot.folds:
            return self._on_stored_hot_rows()._fold(aggs_by_frame)

        within_slice_aggs = {}
        summaries = []
        cross_slice_aggs = []
        merged_aggs = {}
        for name, agg, frame in agg_specs:
            within_slice_aggs[name] = agg.aggregate(agg.value).over(
                frame.window(self._partition, self.order)
            )
            carry = F.lit(None)
            if self.sliced:
                summaries.append(self._summary(agg, frame).alias(name))
                cross_slice_aggs.append(
                    agg.aggregate(F.col(name))
                    .over(frame.window(self.keys, ["_slice"]))
                    .alias(name)
                )
                carry = F.col(f"_carry.{name}")
            merged_aggs[name] = (
                F.coalesce(carry, name)
                if frame is _WindowFrame.ALL
                else agg.merge(F.col(name), carry)
            )

        def apply_aggregates(df: DataFrame) -> DataFrame:
            df = self._with_windows(df, within_slice_aggs, next(iter(aggs_by_frame)))
            if self.sliced:
                # Safe to broadcast: one row per hot-key slice, so the size is bounded like the slice boundaries.
                slice_summaries = self._hot.rows.groupBy(*self.keys, "_slice").agg(
                    *summaries
                )
                carry_df = slice_summaries.select(
                    *self.keys, "_slice", F.struct(*cross_slice_aggs).alias("_carry")
                )
                df = broadcast_left_join(df, carry_df, [*self.keys, "_slice"])
            return df.withColumns(merged_aggs).drop("_carry")

        hot_rows = self._hot and replace(
            self._hot,
            rows=apply_aggregates(self._hot.rows),
            steps=(*self._hot.steps, lambda timeline: timeline._fold(aggs_by_frame)),
            folds=self._hot.folds + 1,
        )
        return replace(
            self, _rows=apply_aggregates(self._rows), _hot=hot_rows, _has_copies=False
        )

    def _summary(self, agg: MergeableAggregate, window_frame: _WindowFrame) -> Column:
        """Return the partial aggregate that a whole slice contributes to the window frames of other slices."""
        if not agg.depends_on_order:
            return agg.aggregate(agg.value)
        min_or_max_by = F.min_by if window_frame is _WindowFrame.AHEAD else F.max_by
        return min_or_max_by(
            agg.value, F.when(agg.value.isNotNull(), F.expr(self.position))
        )


def _slice(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Assign each row a slice index: the number of its key's boundaries below it, found by binary search."""
    position = f"struct({', '.join(order_by)})"
    df = broadcast_left_join(df, hot_keys.cuts, keys).selectExpr(
        "*", "_cuts IS NOT NULL AS _hot", "0 AS _slice"
    )
    for bit in reversed(range(hot_keys.most_cuts.bit_length())):
        is_past_boundary = f"get(_cuts, _slice + {2**bit - 1}) < {position}"
        df = df.withColumn(
            "_slice", F.expr(f"_slice + if({is_past_boundary}, {2**bit}, 0)")
        )
    return df.drop("_cuts")
