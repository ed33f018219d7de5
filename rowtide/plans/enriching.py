"""Jobs for lookup enrichment, and for quarantining and retrying changes that fail it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.functions.times import effective_event_time
from rowtide.operators import enrichment
from rowtide.operators.changes import filter_keyed_changes
from rowtide.operators.fingerprint import fingerprint
from rowtide.operators.replay import Replay
from rowtide.plans.applying import save_replay
from rowtide.plans.workspace import Workspace, job
from rowtide.sinks.tables import AppendOnlyTable, VersionedTable

_RESOLVED_CONDITION = "outcome IN ('released', 'superseded')"


@job
def enrich_with_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each change with the latest lookup data, and flag those whose data is missing or withdrawn."""
    workspace = Workspace(spark, data_dir)
    changes = filter_keyed_changes(workspace.table("user_changes")).select(
        "seq", "user_id", "op"
    )
    return enrichment.enrich_with_current(changes, workspace.table("user_lookup"))


@job
def enrich_as_of_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each change with a point-in-time lookup on event time, so that backfills never use future data."""
    workspace = Workspace(spark, data_dir)
    enriched = enrichment.look_up(
        filter_keyed_changes(workspace.table("user_changes")),
        workspace.table("user_lookup"),
        effective_event_time(),
    )
    return enriched.rows.select("seq", "user_id", "lookup_id", "enriched_data")


@job
def quarantine_failed_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine each change that fails enrichment, and that user's later changes in the batch. Others pass through.

    Quarantined changes are written in full to ``enrichment_errors``. Returns the status of every change.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    checked = enrichment.enrich_or_hold_back(
        filter_keyed_changes(workspace.table("user_changes")),
        workspace.table("user_lookup"),
    )
    saved_changes = workspace.save("checked_changes", checked)
    workspace.save("enrichment_errors", enrichment.as_error_rows(saved_changes))
    return saved_changes.select("seq", "batch_id", "user_id", "status")


@job
def redrive_enrichment_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retry the changes in the error table against the latest lookup data, without overwriting newer rows.

    Each run appends resolved changes to ``redriven``, partitioned by outcome; released changes are flattened,
    enriched and ready to apply. Waiting and unusable changes become the new ``enrichment_errors``. Previously
    resolved changes are skipped, so none is released twice. Returns the latest outcome of every change.
    """
    return _redrive_errors(Workspace(spark, data_dir, out_dir)).select(
        "seq", "user_id", "outcome", "enriched_data"
    )


@job
def reapply_released_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retry the error table and apply the released changes to the user table in their original order.

    The new table's metadata records which ``redriven`` loads it includes, so none is applied twice. Later runs
    build on that table unless the input user table has changed.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    _redrive_errors(workspace)
    redriven = AppendOnlyTable(workspace.out / "redriven")
    output = VersionedTable(workspace.out / "enriched_user")
    users = workspace.table("enriched_user")
    old_metadata = output.last_note({"loads": [], "given": None})
    new_metadata = {"loads": redriven.loads(), "given": fingerprint(users)}
    if old_metadata["given"] == new_metadata["given"]:
        users = output.read().select(*users.columns)
    released = redriven.read_except(old_metadata["loads"]).where("outcome = 'released'")
    return save_replay(
        workspace,
        Replay.of(enrichment.not_superseded(released, users), users),
        new_metadata,
    )


@job
def refresh_enrichment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Re-enrich the user table with the latest lookup data, and flag the rows that changed."""
    workspace = Workspace(spark, data_dir, out_dir)
    return workspace.save(
        "enriched_user",
        enrichment.refresh(
            workspace.table("enriched_user"), workspace.table("user_lookup")
        ),
    )


@job
def enrichment_error_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the error backlog by day and reason, including how many users still lack lookup data."""
    workspace = Workspace(spark, data_dir)
    return enrichment.error_backlog(
        workspace.texts("enrichment_errors"), workspace.table("user_lookup")
    )


def _redrive_errors(workspace: Workspace) -> DataFrame:
    """Retry the errors not resolved by a previous run, and return every error with its latest outcome."""
    redriven = AppendOnlyTable(workspace.out / "redriven", partition_by=["outcome"])
    errors = workspace.table("enrichment_errors")
    if num_previous_runs := len(redriven.loads()):
        errors = errors.dropDuplicates(["seq"]).join(
            redriven.read().where(_RESOLVED_CONDITION), "seq", "left_anti"
        )

    triaged = enrichment.triage_errors(
        errors, workspace.table("user_lookup"), workspace.table("enriched_user")
    )
    triaged = workspace.save("last_triage", triaged)
    redriven.append(f"{num_previous_runs:06d}", triaged.where(_RESOLVED_CONDITION))
    unresolved = triaged.where(f"NOT {_RESOLVED_CONDITION}")
    error_rows = unresolved.selectExpr(
        "seq", "batch_id", "noted_user_id AS user_id", "msg_value", "reason"
    )
    workspace.save("enrichment_errors", error_rows)
    return redriven.read().where(_RESOLVED_CONDITION).unionByName(unresolved)
