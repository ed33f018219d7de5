"""Reports on ordering, lateness and lifecycle patterns in the change feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import ordering
from rowtide.operators.changes import filter_keyed_changes
from rowtide.plans.workspace import Workspace, job

DELAYS_S = (1, 5, 30, 60, 300, 1800)


@job
def sequence_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each user's changes in both arrival order and event-time order."""
    return ordering.sequence_by_key(
        filter_keyed_changes(Workspace(spark, data_dir).table("user_changes"))
    )


@job
def find_out_of_order(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the changes that arrived after a newer change for the same user, to help debug the producer."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.save(
        "out_of_order",
        ordering.find_out_of_order_changes(
            filter_keyed_changes(workspace.table("user_changes"))
        ),
    )


@job
def measure_lateness(
    spark: SparkSession, data_dir: str, delays_s: Sequence[int] = DELAYS_S
) -> DataFrame:
    """Count the changes that would be late under each candidate watermark delay."""
    return ordering.count_late_changes(
        Workspace(spark, data_dir).table("user_changes"), delays_s
    )


@job
def lifecycle_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by lifecycle pattern, and changes whose key is unique in their batch, as the bulk path requires."""
    return ordering.lifecycle_patterns(
        filter_keyed_changes(Workspace(spark, data_dir).table("user_changes"))
    )
