"""Jobs for user table history, point-in-time snapshots and change log compaction."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators import history
from rowtide.operators.changes import with_user_id
from rowtide.plans.applying import replay_by_arrival
from rowtide.plans.workspace import Workspace, job

# Defaults for the jobs' timestamp parameters.
RESTORE_POINTS = (
    datetime(2025, 5, 12, 21, tzinfo=UTC),
    datetime(2025, 5, 13, 0, tzinfo=UTC),
    datetime(2025, 5, 13, 3, tzinfo=UTC),
    datetime(2025, 5, 13, 6, tzinfo=UTC),
)
FAULTY_RELEASE_AT = datetime(2025, 5, 12, 20, tzinfo=UTC)


@job
def user_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every version of each user with its validity interval (SCD Type 2)."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.save(
        "user_history", history.versions(replay_by_arrival(workspace, "arrived_at"))
    )


@job
def users_as_of(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    moments: Sequence[datetime] = RESTORE_POINTS,
) -> DataFrame:
    """Write point-in-time snapshots of the user table to ``snapshots``, one partition per timestamp."""
    workspace = Workspace(spark, data_dir, out_dir)
    snapshots = history.build_snapshots(
        replay_by_arrival(workspace, "arrived_at"), moments
    )
    # Partition by epoch time, since a formatted timestamp would depend on the session time zone.
    with_partition_key = snapshots.selectExpr("*", "unix_millis(as_of) AS as_of_ms")
    return workspace.save(
        "snapshots", with_partition_key, partition_by=["as_of_ms"]
    ).drop("as_of_ms")


@job
def undo_changes_since(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime = FAULTY_RELEASE_AT,
) -> DataFrame:
    """Write a single load of compensating changes that roll the user table back to just before ``since``."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.save(
        "corrections",
        history.compute_rollback_changes(
            replay_by_arrival(workspace, "arrived_at"), since
        ),
    )


@job
def net_changes_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each batch to at most one insert, replace or delete per user, for downstream replicas."""
    return history.compute_net_changes(
        replay_by_arrival(Workspace(spark, data_dir), "batch_id")
    )


@job
def compact_change_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a compacted change log that rebuilds the same table from at most three changes per user."""
    workspace = Workspace(spark, data_dir, out_dir)
    minimal_changes = history.find_minimal_changes(replay_by_arrival(workspace))
    compacted = (
        workspace.table("user_changes")
        .dropDuplicates(["seq"])
        .join(minimal_changes, "seq")
    )
    return with_user_id(workspace.save("user_changes", compacted)).select(
        "seq", "user_id", "op"
    )
