"""Jobs that load commit attempt history and report on writer health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import sink_health
from rowtide.plans.workspace import Workspace, job


@job
def load_metrics_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse commit attempts from the writer log and merge new ones into the metrics history."""
    workspace = Workspace(spark, data_dir, out_dir)
    logged_attempts = sink_health.parse_log_attempts(workspace.table("sink_log"))
    return workspace.save(
        "sink_metrics",
        sink_health.merge_attempts(workspace.table("sink_metrics"), logged_attempts),
    ).drop("attempt_id")


@job
def metrics_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly throughput, duration, retries and failures."""
    return sink_health.compute_hourly_trends(
        Workspace(spark, data_dir).table("sink_metrics")
    )


@job
def find_sink_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which a writer could not commit, with the time to recovery."""
    return sink_health.find_outages(Workspace(spark, data_dir).table("sink_metrics"))


@job
def find_writer_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each writer's restarts and missing metrics reports from its run counter."""
    return sink_health.find_writer_sessions(
        Workspace(spark, data_dir).table("sink_metrics")
    )


@job
def find_slow_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag batches that took more than three times their writer's baseline duration at the time."""
    return sink_health.slow_commits(Workspace(spark, data_dir).table("sink_metrics"))
