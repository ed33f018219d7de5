"""Approximate aggregations, sampling and models for capacity planning and monitoring."""

from __future__ import annotations

from dataclasses import asdict
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.times import to_micros
from rowtide.operators import anomalies, models, sketches
from rowtide.operators.changes import filter_keyed_changes, with_user_id
from rowtide.operators.skew import salted_join
from rowtide.plans.workspace import Workspace, job


@job
def approx_changed_users(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate hourly, daily and overall distinct counts of changed users from persisted hourly sketches."""
    workspace = Workspace(spark, data_dir, out_dir)
    hourly_sketches = sketches.build_hourly_user_sketches(
        filter_keyed_changes(workspace.table("user_changes"))
    )
    return sketches.roll_up_user_sketches(
        workspace.save("hourly_sketches", hourly_sketches)
    )


@job
def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of the lag between event time and arrival time."""
    return sketches.compute_lag_percentiles(
        Workspace(spark, data_dir).table("user_changes")
    )


@job
def approx_hot_users(
    spark: SparkSession, data_dir: str, share: float = 0.004
) -> DataFrame:
    """Find hot keys: users with enough changes to overload a task or partition. Duplicates count toward the load."""
    return sketches.find_hot_users(
        filter_keyed_changes(Workspace(spark, data_dir).table("user_changes")), share
    )


@job
def sample_user_histories(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fraction: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Build a reproducible test feed from a random sample of users, with all their changes and initial rows."""
    workspace = Workspace(spark, data_dir, out_dir)
    is_sampled = sketches.is_sampled(fraction, seed)
    sampled = (
        filter_keyed_changes(workspace.table("user_changes"))
        .where(is_sampled)
        .drop("user_id")
        .distinct()
    )
    changes = with_user_id(workspace.save("user_changes", sampled))
    user_ids = changes.select("user_id").distinct()
    initial_rows = (
        workspace.table("enriched_user")
        .where(is_sampled)
        .join(user_ids, "user_id", "left_semi")
    )
    target_keys = workspace.save("enriched_user", initial_rows).selectExpr(
        "user_id", "true AS is_stored"
    )
    joined = salted_join(changes, target_keys, "user_id", ["seq"])
    return joined.selectExpr("seq", "user_id", "op", "is_stored IS TRUE AS in_target")


@job
def fit_commit_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress batch duration on record and retry counts, to help size batches for the commit interval."""
    return models.commit_duration_fit(Workspace(spark, data_dir).table("sink_metrics"))


@job
def predict_commit_failure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, test_hours: int = 48
) -> DataFrame:
    """Train a model to predict whether a writer's next commit fails, and score attempts in the last ``test_hours``.

    Training uses only earlier attempts. The model is saved as JSON in ``failure_models``; load it with
    ``LinearModel(**stored)`` to score the output of ``with_failure_features``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    attempts = workspace.table("sink_metrics")
    row_count, latest_us = attempts.selectExpr(
        "count(*)", "coalesce(unix_micros(max(logged_at)), 0)"
    ).first()
    is_training = (
        f"unix_micros(logged_at) < {latest_us - to_micros(timedelta(hours=test_hours))}"
    )

    examples = workspace.save(
        "warning_signs", models.with_failure_features(attempts, row_count)
    )
    model = models.fit_logistic_regression(
        examples.where(is_training), list(models.FAILURE_FEATURES), "failed"
    )
    models_dir = workspace.out / "failure_models"
    (models_dir / f"{len(models_dir.names()):06d}.json").publish_json(asdict(model))
    score = model.probability().alias("failure_score")
    return examples.where(f"NOT {is_training}").select(
        "attempt_id", "writer", "failed", score
    )


@job
def forecast_batch_size(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest hourly batch size forecasts: predict the last day from earlier days and compare with actuals."""
    workspace = Workspace(spark, data_dir, out_dir)
    hourly_sizes = workspace.save(
        "hourly_batch_sizes", models.hourly_batch_sizes(workspace.table("sink_metrics"))
    )
    return models.backtest_batch_sizes(hourly_sizes, horizon=timedelta(hours=24))


@job
def detect_feed_anomalies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile each batch and flag the onset of anomalies in volume, operation mix, lateness or errors."""
    workspace = Workspace(spark, data_dir, out_dir)
    return anomalies.flag_shifts(
        workspace.save(
            "batch_profiles", anomalies.profile_batches(workspace.table("user_changes"))
        )
    )
