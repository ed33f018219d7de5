"""Read-only audits of the change log against the user table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions import rules
from rowtide.operators import audits
from rowtide.operators.changes import flatten_and_enrich
from rowtide.operators.replay import Replay, count_outcomes
from rowtide.plans.applying import replay_by_arrival, replay_by_event_time
from rowtide.plans.workspace import Workspace, job

_AFFECTS_PRESENCE_CONDITION = "op IN ('c', 'd')"


@job
def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the writes that would violate the table's not-null or length constraints."""
    is_relevant = (
        F.expr(_AFFECTS_PRESENCE_CONDITION) | rules.first_violation().isNotNull()
    )
    return audits.find_constraint_violations(
        replay_by_arrival(Workspace(spark, data_dir), relevant=is_relevant)
    )


@job
def find_duplicate_creates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the creates that would violate the primary key, and the insert that each conflicts with."""
    replay = replay_by_arrival(
        Workspace(spark, data_dir), "batch_id", relevant=_AFFECTS_PRESENCE_CONDITION
    )
    return audits.duplicate_creates(replay).select(
        "seq", "batch_id", "user_id", "created_by_seq"
    )


@job
def find_ignored_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the updates and deletes that silently match no row, which indicates missing or late creates."""
    return audits.ignored_changes(replay_by_arrival(Workspace(spark, data_dir)))


@job
def find_before_image_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the changes whose before-image name differs from the stored row, which indicates a missed change."""
    workspace = Workspace(spark, data_dir)
    before_name = F.expr("if(before_image.user_id = user_id, before_image.name, NULL)")
    changes = flatten_and_enrich(workspace.table("user_changes")).withColumn(
        "claimed_name", before_name
    )
    return audits.before_image_conflicts(
        Replay.of(changes, workspace.table("enriched_user"), keep=["claimed_name"])
    )


@job
def compare_replay_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users whose final name differs between arrival-order and event-time replays."""
    workspace = Workspace(spark, data_dir)
    return audits.find_name_mismatches(
        replay_by_arrival(workspace), replay_by_event_time(workspace)
    )


@job
def batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the change feed and count the inserted, updated, deleted, ignored and rejected outcomes per batch."""
    outcomes = replay_by_arrival(Workspace(spark, data_dir), "batch_id").outcomes()
    return outcomes.groupBy("batch_id").agg(*count_outcomes())
