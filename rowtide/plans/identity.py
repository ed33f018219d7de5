"""Reports on user ID collisions and ID changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.location import create_scratch_location
from rowtide.operators import identity
from rowtide.operators.changes import filter_keyed_changes
from rowtide.operators.skew import salted_join
from rowtide.plans.workspace import Workspace, job


@job
def find_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct IDs that collide as primary keys under a collation that ignores case and trailing spaces."""
    workspace = Workspace(spark, data_dir)
    return identity.key_collisions(
        filter_keyed_changes(workspace.table("user_changes")),
        workspace.table("enriched_user"),
    )


@job
def resolve_changed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each ID-changing update to the record's final ID, and flag whether the old ID is in the target."""
    workspace = Workspace(spark, data_dir)
    chains = identity.resolve_id_chains(
        identity.find_id_changes(workspace.table("user_changes")),
        create_scratch_location(spark),
    )
    target_keys = workspace.table("enriched_user").selectExpr(
        "user_id AS old_user_id", "true AS is_stored"
    )
    return salted_join(chains, target_keys, "old_user_id", ["seq"]).selectExpr(
        "seq",
        "old_user_id",
        "final_user_id",
        "hops",
        "is_stored IS TRUE AS old_in_target",
    )


@job
def link_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IDs linked by ID changes, so that all of a person's changes can be routed or erased together."""
    changes = Workspace(spark, data_dir).table("user_changes")
    return identity.group_linked_ids(
        identity.find_id_changes(changes), create_scratch_location(spark)
    )
