"""Compare the arrival order of changes with their event-time order.

All functions assume that ``batch_id`` and ``arrived_at`` are non-decreasing in ``seq``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.rules import IS_KNOWN_OP
from rowtide.functions.times import to_micros, millis_between
from rowtide.operators.skew import split_hot_keys
from rowtide.operators.timeline import (
    Timeline,
    count,
    greatest,
    least,
    nearest_non_null,
)

# How far out of order producers may send changes.
ALLOWED_DISORDER_MS = 5_000

# Two changes are duplicates if they match on these columns.
CONTENT_COLUMNS = ("op", "before_image", "after_image", "event_ms")


def sequence_by_key(changes: DataFrame) -> DataFrame:
    """Number each user's changes in arrival and event-time order, and add the ``seq`` of the previous arrival."""
    df = changes.selectExpr("seq", "user_id", "coalesce(event_ms, 0) AS event_ms")
    regular_df, hot_df = split_hot_keys(df, ["user_id"], ["seq"])
    # The two orderings partition a hot key differently. Without hot keys, both numberings share one shuffle.
    numbered = _add_sequence_numbers(regular_df, hot_rows=0)
    return (
        numbered
        if hot_df is None
        else numbered.union(_add_sequence_numbers(hot_df, hot_df.count()))
    )


def _add_sequence_numbers(df: DataFrame, hot_rows: int) -> DataFrame:
    by_arrival = Timeline.of(
        df, ["user_id"], ["seq"], drop_copies=True, size=hot_rows
    ).look_back(arrived_before=count(), previous_seq=greatest("seq"))
    by_event_time = Timeline.of(
        by_arrival.rows, ["user_id"], ["event_ms", "seq"], sample_from=df, size=hot_rows
    )
    return by_event_time.look_back(happened_before=count()).rows.selectExpr(
        "seq",
        "user_id",
        "arrived_before + 1 AS arrival_pos",
        "happened_before + 1 AS time_pos",
        "previous_seq",
    )


def find_out_of_order_changes(changes: DataFrame) -> DataFrame:
    """Return changes that arrived after a newer change for the same user, each paired with the newest such change."""
    df = changes.selectExpr(
        "seq", "batch_id", "user_id", "coalesce(event_ms, 0) AS event_ms"
    )
    return (
        Timeline.of(df, ["user_id"], ["seq"], drop_copies=True)
        .look_back(
            newest=greatest("struct(event_ms, -seq AS earliness)"),
            newest_of_last_batch=greatest("struct(batch_id, event_ms)"),
        )
        .where("event_ms < newest.event_ms")
        .rows.selectExpr(
            "seq",
            "user_id",
            "event_ms",
            "-newest.earliness AS newer_seq",
            "newest.event_ms - event_ms AS behind_ms",
            "newest_of_last_batch > struct(batch_id, event_ms) AS within_batch",
        )
    )


def event_time_by_batch(changes: DataFrame) -> DataFrame:
    """Return the maximum event time of each batch (``newest``) and of all preceding batches (``newest_before``).

    The window runs over one row per batch, so its input grows with elapsed time rather than data volume.
    """
    preceding_window = Window.orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    batches = changes.groupBy("batch_id").agg(F.max("event_ms").alias("newest"))
    return batches.withColumn("newest_before", F.max("newest").over(preceding_window))


def count_late_changes(changes: DataFrame, delays_s: Sequence[int]) -> DataFrame:
    """For each delay, count timestamped changes that lag the maximum event time seen so far by more than that delay."""
    timestamped = changes.where("event_ms <> 0").select("batch_id", "seq", "event_ms")
    # Seed each batch with the maximum event time of all preceding batches to avoid a window over the whole feed.
    seed_rows = event_time_by_batch(timestamped).selectExpr(
        "batch_id", "bigint(NULL) AS seq", "newest_before AS event_ms"
    )
    late_counts = ", ".join(
        f"struct({delay} AS delay_s, count_if(event_ms < newest - {delay * 1000}) AS late_changes)"
        for delay in delays_s
    )
    return (
        Timeline.of(
            timestamped.union(seed_rows),
            ["batch_id"],
            ["seq"],
            drop_copies=True,
            sample_from=timestamped,
        )
        .look_back(newest=greatest("event_ms"))
        .where("seq IS NOT NULL")
        .rows.selectExpr("count(*) AS changes", f"array({late_counts}) AS delays")
        .selectExpr("changes", "inline(delays)")
        .selectExpr(
            "delay_s",
            "changes",
            "late_changes",
            "try_divide(late_changes, changes) AS late_share",
        )
    )


def lifecycle_patterns(changes: DataFrame) -> DataFrame:
    """Count users and changes per lifecycle pattern. ``lone_changes`` are a user's only change in their batch.

    A history has a named pattern if a create occurs only as its first change and a delete only as its last. This is
    derived from per-user counts and ``seq`` bounds, so full histories are never collected.
    """
    per_batch = (
        changes.where(IS_KNOWN_OP)
        .select("user_id", "batch_id", "seq", "op")
        .distinct()
        .groupBy("user_id", "batch_id")
        .agg(
            F.expr("count(*) AS changes"),
            F.expr("min(seq) AS first_seq"),
            F.expr("max(seq) AS last_seq"),
            F.expr("max(if(op = 'c', seq, NULL)) AS last_create"),
            F.expr("min(if(op = 'd', seq, NULL)) AS first_delete"),
            F.expr("any(op = 'u') AS updated"),
        )
    )
    pattern_sql = """CASE WHEN max(last_create) > min(first_seq) OR min(first_delete) < max(last_seq) THEN 'other'
                      ELSE concat(nvl2(max(last_create), 'c', ''), if(any(updated), 'u', ''),
                                  nvl2(min(first_delete), 'd', '')) END AS pattern"""
    per_user = per_batch.groupBy("user_id").agg(
        F.expr(pattern_sql),
        F.expr("sum(changes) AS changes"),
        F.expr("count_if(changes = 1) AS lone_changes"),
    )
    return per_user.groupBy("pattern").agg(
        F.expr("count(*) AS users"),
        F.expr("sum(changes) AS changes"),
        F.expr("sum(lone_changes) AS lone_changes"),
    )


def mark_resends(
    changes: DataFrame, max_gap: timedelta, size: int | None = None
) -> DataFrame:
    """Add ``is_resend``: true if identical content arrived at most ``max_gap`` earlier, even as a resend itself."""
    return (
        Timeline.of(changes, CONTENT_COLUMNS, ["seq"], drop_copies=True, size=size)
        .look_back(last_sent=nearest_non_null("unix_micros(arrived_at)"))
        .rows.withColumn(
            "is_resend",
            F.expr(
                f"(unix_micros(arrived_at) - last_sent <= {to_micros(max_gap)}) IS TRUE"
            ),
        )
        .drop("last_sent")
    )


def find_overtaking_candidates(
    changes: DataFrame, max_delay: timedelta, size: int | None = None
) -> DataFrame:
    """Filter timestamped changes to the candidates for :func:`find_first_overtaken_create`.

    Arrival time is bucketed into periods of length ``max_delay``, and each create is also assigned to the previous
    period. For each user and period, keep the updates and deletes followed by an older create, and the creates
    preceded by a newer update or delete. Each row gets the number of creates before and after it in the period.
    """
    period_sql = f"(unix_micros(arrived_at) div {to_micros(max_delay)})"
    periods = F.expr(
        f"explode(sequence({period_sql} - if(op = 'c', 1, 0), {period_sql}))"
    )
    bucketed = changes.where(IS_KNOWN_OP).withColumn("period", periods)
    return (
        Timeline.of(
            bucketed, ["user_id", "period"], ["seq"], drop_copies=True, size=size
        )
        .look_both_ways(
            back={
                "newest_change": greatest("if(op <> 'c', event_ms, NULL)"),
                "creates_before": count("op = 'c'"),
            },
            ahead={
                "oldest_create": least("if(op = 'c', event_ms, NULL)"),
                "creates_after": count("op = 'c'"),
            },
        )
        .where("if(op = 'c', event_ms < newest_change, event_ms > oldest_create)")
        .rows.drop("newest_change", "oldest_create")
    )


def find_first_overtaken_create(
    candidates: DataFrame, max_delay: timedelta
) -> DataFrame:
    """For each update or delete, find the user's first create that is older but arrived up to ``max_delay`` later.

    Joining changes to creates would be quadratic for a hot key, so rows are grouped by the bits of ``creates_after``.
    A create arrives after a change if and only if its count is lower, in which case there is a unique highest bit
    where the two counts differ. Each row is exploded into one group per bit at which it could match. Within a group,
    all creates arrived after all changes, so a running minimum in event-time order finds the first older create.
    """
    bit_positions = "sequence(0, length(bin(creates_before + creates_after + if(op = 'c', 1, 0))) - 1)"
    exploded = (
        candidates.selectExpr(
            "*", f"explode({bit_positions}) AS bit", "op = 'c' AS is_create"
        )
        .where("bit_get(creates_after, bit) = if(is_create, 0, 1)")
        .withColumn("higher_bits", F.expr("shiftright(creates_after, bit + 1)"))
    )
    return (
        Timeline.of(
            exploded,
            ["user_id", "period", "bit", "higher_bits"],
            ["event_ms", "is_create", "seq"],
        )
        .look_back(
            create_seq=least("if(is_create, seq, NULL)"),
            create_at=least("if(is_create, arrived_at, NULL)"),
        )
        .where(
            f"NOT is_create AND unix_micros(create_at) - unix_micros(arrived_at) <= {to_micros(max_delay)}"
        )
        .rows.groupBy("seq")
        .agg(
            F.min("create_seq").alias("create_seq"),
            F.min(millis_between("arrived_at", "create_at")).alias("waited_ms"),
        )
    )
