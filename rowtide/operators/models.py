"""Regression models of the sink's behaviour.

Spark aggregates the history into fixed-size sufficient statistics in one pass. The models are fitted to those
statistics on the driver, and predictions are returned as column expressions.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from rowtide.functions.times import DAY_US, HOUR_US, floor_timestamp, to_micros
from rowtide.operators.sink_health import (
    FAILED,
    TOTAL_RETRIES_EXPR,
    SUCCEEDED_CONDITION,
    build_writer_timeline,
    build_median_sql,
)

DURATION_TERMS = ("records", "sql_retries", "commit_retries")

# Failure predictors derived from a writer's previous attempts. After a failure, the other features add no information.
FAILURE_FEATURES = {
    "failed_last": "last.failed",
    "retried_statements": "NOT last.failed AND last.sql_retries > 0",
    "retried_commit": "NOT last.failed AND last.commit_retries > 0",
    "retried_lately": "NOT last.failed AND earlier_retries > 0",
    "slow_commit": "NOT last.failed AND last.commit_ms > 1.5 * usual_commit_ms",
    "slower_commit": "NOT last.failed AND last.commit_ms > 2 * usual_commit_ms",
    "slowest_commit": "NOT last.failed AND last.commit_ms > 3 * usual_commit_ms",
}
_RECENT_ATTEMPTS = 20
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def value(self) -> Column:
        terms = (
            F.col(feature).cast("double") * weight
            for feature, weight in self.weights.items()
        )
        return sum(terms, start=F.lit(self.intercept))

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.value()))


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str, ridge: float = 0.0
) -> LinearModel:
    """Fit a linear regression of ``target`` from means and covariances. Constant features get a weight of 0."""
    columns = [*features, target]
    covariances = (F.covar_pop(x, y) for x, y in itertools.product(features, columns))
    # Detect constant features by their range, since their computed variance may not be exactly 0.
    range_exprs = (F.max(feature) - F.min(feature) for feature in features)
    moments = df.agg(
        F.array(*map(F.avg, columns)), F.array(*covariances), F.array(*range_exprs)
    ).first()
    means, covariance, ranges = (
        np.nan_to_num(np.array(values, dtype=float)) for values in moments
    )
    covariance = covariance.reshape(len(features), len(columns))

    stddev = np.sqrt(np.diag(covariance))
    scale = np.divide(1, stddev, out=np.zeros_like(stddev), where=ranges > 0)
    correlation = covariance[:, :-1] * np.outer(scale, scale) + ridge * np.eye(
        len(features)
    )
    weights = (
        scale * np.linalg.lstsq(correlation, covariance[:, -1] * scale, rcond=1e-12)[0]
    )
    return LinearModel(
        float(means[-1] - weights @ means[:-1]),
        dict(zip(features, (weights + 0.0).tolist())),
    )


def fit_logistic_regression(
    df: DataFrame, features: Sequence[str], label: str, ridge: float = 1.0
) -> LinearModel:
    """Fit a logistic regression of a boolean ``label`` on boolean ``features``.

    The fit uses exact counts per feature combination, so it does not depend on partitioning.
    """
    counts = df.groupBy(*features).agg(F.count("*"), F.count_if(label)).collect()
    count_matrix = np.array(sorted(counts), dtype=float).reshape(-1, len(features) + 2)
    design = np.column_stack([np.ones(len(count_matrix)), count_matrix[:, :-2]])
    trials = count_matrix[:, -2]
    positives = count_matrix[:, -1]

    weights = np.zeros(len(features) + 1)
    for _ in range(_NEWTON_STEPS):
        probability = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (positives - trials * probability) - ridge * weights
        hessian = design.T * (
            trials * probability * (1 - probability)
        ) @ design + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1.0, np.abs(step).max())
    return LinearModel(float(weights[0]), dict(zip(features, weights[1:].tolist())))


def commit_duration_fit(attempts: DataFrame) -> DataFrame:
    """Regress successful batch duration (ms) on records and retries. Return one row per term, intercept included."""
    succeeded = (
        attempts.where(SUCCEEDED_CONDITION)
        .select("attempt_id", *DURATION_TERMS, "total_ms")
        .distinct()
    )
    model = fit_least_squares(succeeded, DURATION_TERMS, "total_ms")
    coefficients = {"intercept": model.intercept, **model.weights}
    terms = F.explode(
        F.create_map(*map(F.lit, itertools.chain(*coefficients.items())))
    ).alias("term", "coefficient")
    rmse = F.sqrt(F.avg(F.pow(F.col("total_ms") - model.value(), 2)))
    return succeeded.agg(F.count("*").alias("attempts"), rmse.alias("rmse_ms")).select(
        terms, "attempts", "rmse_ms"
    )


def with_failure_features(attempts: DataFrame, size: int | None = None) -> DataFrame:
    """Return the ``failed`` label and failure features for every attempt except each writer's first.

    Features are computed from strictly earlier attempts.
    """

    def build_history_columns(window: WindowSpec) -> dict[str, Column]:
        metrics = F.expr(
            f"struct({FAILED} AS failed, sql_retries, commit_retries, commit_ms)"
        )
        return {
            "last": F.lag(metrics).over(window),
            "earlier_retries": F.sum(
                F.expr(f"if({FAILED}, 0, {TOTAL_RETRIES_EXPR})")
            ).over(window.rowsBetween(-3, -2)),
            "commits": F.collect_list("commit_ms").over(
                window.rowsBetween(-_RECENT_ATTEMPTS, -2)
            ),
        }

    return (
        build_writer_timeline(attempts, size)
        .sliding(_RECENT_ATTEMPTS, build_history_columns)
        .where("last IS NOT NULL")
        .withColumn("usual_commit_ms", F.expr(build_median_sql("commits")))
        .selectExpr(
            *("attempt_id", "writer", "logged_at", f"{FAILED} AS failed"),
            *(
                f"({condition}) IS TRUE AS {name}"
                for name, condition in FAILURE_FEATURES.items()
            ),
        )
    )


def hourly_batch_sizes(attempts: DataFrame) -> DataFrame:
    """Return the mean size of successful batches per UTC hour as ``actual_records``."""
    return (
        attempts.where(SUCCEEDED_CONDITION)
        .select(
            "attempt_id",
            floor_timestamp("logged_at", HOUR_US).alias("hour_start"),
            "records",
        )
        .distinct()
        .groupBy("hour_start")
        .agg(F.avg("records").alias("actual_records"))
    )


def backtest_batch_sizes(hourly_sizes: DataFrame, horizon: timedelta) -> DataFrame:
    """Forecast the last ``horizon`` of :func:`hourly_batch_sizes` from the daily seasonality of the preceding hours.

    Seasonality is modelled with two daily harmonics, which also interpolates hours of the day with no training data.
    """
    angle = f"2 * pi() * pmod(unix_micros(hour_start), {DAY_US}) / {DAY_US}"
    fourier_terms = {
        f"{func}_{k}": F.expr(f"{func}({k} * {angle})")
        for k in (1, 2)
        for func in ("sin", "cos")
    }
    last_hour_us = hourly_sizes.selectExpr(
        "coalesce(max(unix_micros(hour_start)), 0)"
    ).first()[0]
    is_training = f"unix_micros(hour_start) <= {last_hour_us - to_micros(horizon)}"
    features_df = hourly_sizes.withColumns(fourier_terms)
    model = fit_least_squares(
        features_df.where(is_training),
        list(fourier_terms),
        "actual_records",
        ridge=0.02,
    )
    forecast = F.greatest(F.round(model.value(), 3), F.lit(0.0)).alias(
        "forecast_records"
    )
    return features_df.where(f"NOT {is_training}").select(
        "hour_start", "actual_records", forecast
    )
