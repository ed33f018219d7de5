"""Batch jobs that apply a stored change log or a staged load to the user table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.caching import cached
from rowtide.operators import bulk, envelopes
from rowtide.operators.changes import (
    FLAT_COLUMNS,
    defect_reason,
    flatten_and_enrich,
    filter_keyed_changes,
)
from rowtide.operators.replay import Replay
from rowtide.operators.topic import ARRIVAL_ORDER
from rowtide.plans.workspace import Workspace, job
from rowtide.schemas import USER_COLUMNS
from rowtide.sinks.database import Database, DatabaseTable
from rowtide.sinks.database_loader import DatabaseLoader
from rowtide.sinks.loader import Load
from rowtide.sinks.tables import VersionedTable


def replay_by_arrival(
    workspace: Workspace, *passthrough_columns: str, relevant: Column | str = "true"
) -> Replay:
    """Replay the change log against the user table in arrival order, retaining ``passthrough_columns``.

    Spark cannot push a filter through the replay, so use ``relevant`` to select the changes that affect the result.
    """
    changes = flatten_and_enrich(workspace.table("user_changes")).where(relevant)
    return Replay.of(
        changes, workspace.table("enriched_user"), ["seq"], passthrough_columns
    )


def replay_by_event_time(workspace: Workspace) -> Replay:
    changes = flatten_and_enrich(workspace.table("user_changes")).fillna(
        0, ["event_ms"]
    )
    return Replay.of(changes, workspace.table("enriched_user"), ["event_ms", "seq"])


def save_replay(
    workspace: Workspace, replay: Replay, metadata: dict | None = None
) -> DataFrame:
    """Write the new ``enriched_user`` with its ``metadata``, and rejected changes with reasons to ``quarantine``."""
    with cached(replay.shared):
        rejected = replay.outcomes().where("outcome = 'rejected'")
        workspace.save(
            "quarantine",
            rejected.select(*replay.steps.order, "op", *USER_COLUMNS, "reason").hint(
                "rebalance"
            ),
        )
        return VersionedTable(workspace.out / "enriched_user").replace(
            replay.table(), metadata
        )


@job
def apply_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the full change log into the user table in arrival order, as a backfill or rebuild.

    Writes the new ``enriched_user``, and rejected changes with their reasons to ``quarantine``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    return save_replay(workspace, replay_by_arrival(workspace))


@job
def rebuild_users_from_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply stored topic records, such as the archive, in one pass. Produces the same table as the streaming job."""
    workspace = Workspace(spark, data_dir, out_dir)
    decoded = flatten_and_enrich(envelopes.decode(workspace.texts("change_topic")))
    with cached(
        decoded.select(
            *ARRIVAL_ORDER, *FLAT_COLUMNS, envelopes.defect().alias("defect")
        )
    ) as changes:
        return save_replay(
            workspace,
            Replay.of(changes, workspace.table("enriched_user"), ARRIVAL_ORDER),
        )


@job
def apply_changes_by_event_time(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the user table in event-time order to correct for late-arriving changes."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.save("enriched_user", replay_by_event_time(workspace).table())


@job
def sync_users_until_error(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the log in fail-fast mode: the first rejected change rolls back its batch and later batches are skipped.

    Fail-fast and permissive replays agree up to that change, so one pass finds the batch without a job per batch.
    The change is written to ``failure``, and every result row includes the ``failed_batch_id``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    rejected = (
        replay_by_arrival(workspace, "batch_id")
        .outcomes()
        .where("outcome = 'rejected'")
    )
    first_rejected = rejected.selectExpr(
        "min(struct(batch_id, seq, op, user_id, reason)) AS first"
    ).where("first IS NOT NULL")
    failure = workspace.save("failure", first_rejected.select("first.*")).first()

    users = replay_by_arrival(
        workspace, relevant=f"batch_id < {failure.batch_id}" if failure else "true"
    ).table()
    failed_batch_id = F.lit(failure.batch_id if failure else None).cast("bigint")
    return workspace.save("enriched_user", users).withColumn(
        "failed_batch_id", failed_batch_id
    )


@job
def stage_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the staging table with the flattened, enriched change log.

    Changes with an unknown op or no user ID go to ``set_aside``. Constraints are checked when the load is applied.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    staging = VersionedTable(workspace.out / "staged_changes")
    if not staging.versions():
        staging.replace(workspace.table("staged_changes"))

    checked = workspace.table("user_changes").withColumn("reason", defect_reason())
    workspace.save("set_aside", checked.where("reason IS NOT NULL").distinct())
    valid_changes = flatten_and_enrich(checked.where("reason IS NULL")).select(
        "seq", *FLAT_COLUMNS
    )
    return staging.replace(valid_changes.fillna(0).distinct())


@job
def split_by_key_multiplicity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split out the changes whose user appears only once in their batch, which can be applied in bulk.

    Both groups are written to the ``lanes`` table, partitioned by ``lane``.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    classified = bulk.split_by_key_multiplicity(
        filter_keyed_changes(workspace.table("user_changes"))
    )
    return workspace.save("lanes", classified, ["lane"]).select(
        "seq", "batch_id", "user_id", "changes_in_batch", "lane"
    )


@job
def apply_creates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bulk insert the staged creates. Invalid creates and those for existing users go to ``set_aside``."""
    workspace = Workspace(spark, data_dir, out_dir)
    users = workspace.table("enriched_user")
    staged_changes = workspace.table("staged_changes")
    workspace.save("set_aside", bulk.find_rejected_creates(users, staged_changes))
    return workspace.save("enriched_user", bulk.apply_creates(users, staged_changes))


@job
def apply_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bulk apply the latest valid staged update for each existing user. Invalid updates go to ``set_aside``."""
    workspace = Workspace(spark, data_dir, out_dir)
    users = workspace.table("enriched_user")
    staged_changes = workspace.table("staged_changes")
    workspace.save("set_aside", bulk.find_rejected_updates(users, staged_changes))
    return workspace.save("enriched_user", bulk.apply_updates(users, staged_changes))


@job
def apply_deletes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bulk apply the staged deletes to the user table."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.save(
        "enriched_user",
        bulk.apply_deletes(
            workspace.table("enriched_user"), workspace.table("staged_changes")
        ),
    )


@job
def apply_changes_hybrid(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the staged load in bulk for users with a single change, and in event-time order for the rest.

    Both results are committed atomically in a single write.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    replay = bulk.HybridReplay.of(
        workspace.table("staged_changes"),
        workspace.table("enriched_user"),
        ["event_ms", "seq"],
    )
    with cached(replay.shared):
        return workspace.save("enriched_user", replay.table())


@job
def write_changes_to_database(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Commit the staged load to a database's user table exactly once, in a single transaction with retries.

    The load is identified by its contents, so reruns are idempotent. If ``database`` is omitted, an embedded one
    is created in the output directory (local mode only). Returns the table read back from the database.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    target = DatabaseTable(database or Database.embedded(workspace.out / "database"))
    target.create_if_missing(workspace.table("enriched_user"))
    DatabaseLoader(target, workspace.out).apply(
        Load.named_by_contents(workspace.table("staged_changes"), ["seq"])
    )
    return target.read()
