"""Jobs that load, reconcile and repair the user table from a full dump of the source system."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.caching import cached
from rowtide.operators import envelopes, source_dump
from rowtide.operators.fingerprint import fingerprint
from rowtide.operators.replay import TOMBSTONE_COLUMN
from rowtide.plans.workspace import Workspace, job
from rowtide.sinks.keyed_table import KeyedTable
from rowtide.sources.change_files import write_export

# Default for ``taken_at``, since a dump does not record its snapshot time.
DUMP_TAKEN_AT = datetime(2025, 5, 12, 18, tzinfo=UTC)


@job
def initial_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    taken_at: datetime = DUMP_TAKEN_AT,
) -> DataFrame:
    """Create the user table and populate it from the dump before change data capture starts.

    Rows that violate a constraint go to ``quarantine``. Reloading a dump is a no-op; a new dump replaces the rows.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    dump = workspace.table("legacy_users")
    target = KeyedTable(workspace.out / "enriched_user")
    workspace.save("quarantine", source_dump.find_invalid_rows(dump))
    target.create_if_missing()
    if not target.has_load(
        load_id := f"dump-{_format_timestamp(taken_at)}-{fingerprint(dump)}"
    ):
        upserts = source_dump.build_initial_load(dump, taken_at).withColumn(
            TOMBSTONE_COLUMN, F.lit(False)
        )
        tombstones = (
            target.read()
            .join(upserts, "user_id", "left_anti")
            .withColumn(TOMBSTONE_COLUMN, F.lit(True))
        )
        with target.transaction(load_id) as transaction:
            transaction.stage(upserts.unionByName(tombstones))
            transaction.commit()
    return target.read()


@job
def reconcile_with_source(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarize drift between the user table and the dump by creation month. Mismatches go to ``differences``."""
    workspace = Workspace(spark, data_dir, out_dir)
    with cached(
        source_dump.reconcile_users(
            workspace.table("legacy_users"), workspace.table("enriched_user")
        )
    ) as comparison:
        workspace.save(
            "differences", comparison.where("verdict <> 'equal'").hint("rebalance")
        )
        return workspace.save(
            "summary",
            comparison.groupBy("created_month", "verdict").agg(
                F.count("*").alias("users")
            ),
        )


@job
def snapshot_diff_to_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    taken_at: datetime = DUMP_TAKEN_AT,
) -> DataFrame:
    """Compute the changes that sync the user table with the dump, and write them to ``exports`` for publishing."""
    workspace = Workspace(spark, data_dir, out_dir)
    repairs = source_dump.build_repair_changes(
        workspace.table("legacy_users"), workspace.table("enriched_user"), taken_at
    )
    # Each user's changes are generated from a single row, so they stay adjacent and ordered without a sort.
    write_export(
        repairs.select(envelopes.encode()),
        workspace.out / "exports",
        f"repairs-{_format_timestamp(taken_at)}",
    )
    return repairs.selectExpr(
        "user_id",
        "step_no",
        "op",
        "before_image.name AS before_name",
        "after_image.name AS after_name",
    )


def _format_timestamp(timestamp: datetime) -> str:
    return f"{timestamp.astimezone(UTC):%Y%m%d-%H%M%S}"
