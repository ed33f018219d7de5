"""Change-point detection on per-batch metrics of the change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowtide.functions import rules
from rowtide.operators.changes import flatten_and_enrich
from rowtide.operators.ordering import ALLOWED_DISORDER_MS

# Change categories that are monitored as a proportion of each batch.
MONITORED_CONDITIONS = {
    "creates": "op = 'c'",
    "updates": "op = 'u'",
    "deletes": "op = 'd'",
    "late": f"event_ms <> 0 AND event_ms < unix_millis(arrived_at) - {ALLOWED_DISORDER_MS}",
    "errors": f"NOT {rules.IS_KNOWN_OP} OR user_id IS NULL OR op <> 'd' AND violation IS NOT NULL",
}


def profile_batches(changes: DataFrame) -> DataFrame:
    """Return the start time, total change count and count per monitored category for each ``batch_id``."""
    return (
        flatten_and_enrich(changes)
        .withColumn("violation", rules.first_violation())
        .selectExpr(
            "seq",
            "batch_id",
            "arrived_at",
            *(
                f"({condition}) IS TRUE AS {name}"
                for name, condition in MONITORED_CONDITIONS.items()
            ),
        )
        .distinct()
        .groupBy("batch_id")
        .agg(
            F.expr("min(arrived_at) AS started_at"),
            F.expr("count(*) AS changes"),
            *(F.count_if(name).alias(name) for name in MONITORED_CONDITIONS),
        )
    )


def flag_shifts(
    profiles: DataFrame,
    baseline_size: int = 120,
    spans: Sequence[int] = (1, 10, 120),
    min_score: float = 4.5,
    min_ratio: float = 3.0,
) -> DataFrame:
    """Add each batch's most anomalous ``signal`` and whether a shift in it starts at that batch (``flagged``).

    A signal is the batch volume or the proportion of a monitored category. Its ``expected`` rate is estimated from
    the preceding ``baseline_size`` batches and compared with the ``observed`` rate over a forward window of each size
    in ``spans``, to detect both spikes and small, sustained shifts. A shift must reach ``min_score`` and also change
    the rate by a factor of ``min_ratio``, since daily seasonality alone is significant on a high-volume feed. It
    starts where its ``score`` peaks. For batches with insufficient history, ``judged`` is false and ``flagged`` is null.

    The window functions process one row per batch, so their input scales with elapsed time rather than traffic.
    """
    meets_min_ratio = (
        f"greatest(observed, expected) >= {min_ratio} * least(observed, expected)"
    )
    comparison = f"struct(score >= {min_score} AND {meets_min_ratio} AS shifted, score, span, expected, observed)"
    best_scores = (
        _scores(_compute_signal_rates(profiles), baseline_size, spans)
        .groupBy("signal", "batch_id")
        .agg(F.expr(f"max({comparison}) AS best"))
    )
    peak = F.coalesce(
        *(
            F.when(
                F.col("best.span") == span,
                F.max("best").over(_batch_window(-span, span)),
            )
            for span in spans
        )
    )
    findings = (
        best_scores.withColumn(
            "flagged", F.col("best.shifted") & (F.col("best") == peak)
        )
        .groupBy("batch_id")
        .agg(
            F.expr(
                "max(struct(flagged, best.score, signal, best.expected, best.observed)) AS finding"
            )
        )
        .select("batch_id", "finding.*")
    )
    return profiles.join(findings, "batch_id", "left").withColumn(
        "judged", F.isnotnull("flagged")
    )


def _compute_signal_rates(profiles: DataFrame) -> DataFrame:
    """Unpivot to one row per batch and signal, with the rate expressed as ``events`` per unit of ``exposure``."""
    stack_args = ", ".join(f"'{name}', {name}" for name in MONITORED_CONDITIONS)
    signals = profiles.selectExpr(
        "batch_id",
        "changes",
        f"stack({len(MONITORED_CONDITIONS) + 1}, 'volume', changes, {stack_args}) AS (signal, events)",
    )
    # Empty batches have no row, so average the next batch's volume over the gap.
    batch_gap = F.coalesce(
        F.col("batch_id") - F.max("batch_id").over(_batch_window(-1, -1)), F.lit(1)
    )
    return signals.withColumn(
        "exposure",
        F.when(F.col("signal") == "volume", batch_gap).otherwise(F.col("changes")),
    )


def _scores(signals: DataFrame, baseline_size: int, spans: Sequence[int]) -> DataFrame:
    """Score each forward window against the preceding baseline.

    The score is the square root of a Poisson likelihood-ratio statistic, corrected for overdispersion in the
    baseline. It can be interpreted like a z-score.
    """

    def sum_over_window(start: int, end: int) -> Column:
        sum_exprs = {
            "batches": "1",
            "events": "events",
            "exposure": "exposure",
            "squares": "events / exposure * events",
        }
        return F.struct(
            *(
                F.sum(F.expr(expr)).over(_batch_window(start, end)).alias(name)
                for name, expr in sum_exprs.items()
            )
        )

    def build_deviance_term(period: str) -> str:
        return f"if({period}.events = 0, 0, {period}.events * ln({period}.events / ({period}.exposure * pooled)))"

    forward_totals = F.array(
        *(
            F.struct(
                F.lit(span).alias("span"), sum_over_window(0, span - 1).alias("future")
            )
            for span in spans
        )
    )
    likelihood_ratio = f"greatest(2 * ({build_deviance_term('future')} + {build_deviance_term('past')}), 0)"
    dispersion = "greatest(try_divide(past.squares - past.events * expected, expected * (past.batches - 1)), 1)"
    return (
        signals.withColumns(
            {"past": sum_over_window(-baseline_size, -1), "futures": forward_totals}
        )
        .where(f"past.batches >= {max(2, baseline_size // 4)}")
        .selectExpr("batch_id", "signal", "past", "inline(futures)")
        .selectExpr(
            "*",
            "past.events / past.exposure AS expected",
            "future.events / future.exposure AS observed",
            "(past.events + future.events) / (past.exposure + future.exposure) AS pooled",
        )
        .selectExpr("*", f"sqrt({likelihood_ratio} / {dispersion}) AS score")
    )


def _batch_window(start: int, end: int) -> WindowSpec:
    return Window.partitionBy("signal").orderBy("batch_id").rowsBetween(start, end)
