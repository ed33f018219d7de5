"""Auxiliary streaming jobs over stored feeds. Rerunning with the same ``out_dir`` resumes from the checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.changes import with_user_id
from rowtide.plans.workspace import Workspace, job
from rowtide.sources.playback import FilePlayback
from rowtide.streaming.feeds import (
    LateCreateMatcher,
    PrefetchEnricher,
    EventTimeReorderer,
    ResendDeduplicator,
)
from rowtide.streaming.intake import FileIngest, TopicArchive
from rowtide.streaming.monitors import (
    ChangeBurstMonitor,
    ChangeRateMonitor,
    CommitAlertMonitor,
)
from rowtide.streaming.replica import LastWriteWinsReplica


@job
def ingest_change_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest exported files into a typed change table as they arrive, and return the per-file manifest."""
    workspace = Workspace(spark, data_dir, out_dir)
    ingest = FileIngest(workspace.out, workspace.checkpoint)
    ingest.follow(
        FilePlayback(workspace.table("change_lines"), workspace.out / "playback")
    )
    return ingest.manifest.read()


@job
def stream_archive_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the raw topic into hourly directories, and return archive statistics per hour and topic partition."""
    workspace = Workspace(spark, data_dir, out_dir)
    archive = TopicArchive(workspace.out / "change_topic", workspace.checkpoint)
    archive.follow(workspace.playback("change_topic"))
    hour_start = F.expr(
        "timestamp_seconds(unix_date(date) * 86400L + hour * 3600) AS hour_start"
    )
    return (
        archive.read()
        .groupBy(hour_start, "partition_id")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("min(log_offset) AS first_offset"),
            F.expr("max(log_offset) AS last_offset"),
            F.expr("sum(coalesce(octet_length(msg_value), 0)) AS value_bytes"),
        )
    )


@job
def stream_change_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count creates, updates and deletes in five-minute event-time windows that slide every minute."""
    workspace = Workspace(spark, data_dir, out_dir)
    monitor = ChangeRateMonitor(workspace.out / "rates", workspace.checkpoint)
    monitor.follow(workspace.playback("user_changes"))
    return monitor.rates.read()


@job
def stream_change_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Detect bursts of changes per user. Returns closed bursts and those still open at the end of the feed."""
    workspace = Workspace(spark, data_dir, out_dir)
    monitor = ChangeBurstMonitor(workspace.out / "bursts", workspace.checkpoint)
    monitor.follow(workspace.playback("user_changes"))
    return monitor.closed.read().union(monitor.open_bursts())


@job
def stream_commit_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a writer has three consecutive failures or reports nothing for over three minutes."""
    workspace = Workspace(spark, data_dir, out_dir)
    monitor = CommitAlertMonitor(workspace.out / "alerts", workspace.checkpoint)
    monitor.follow(workspace.playback("sink_metrics"))
    return monitor.alerts.read()


@job
def stream_drop_resends(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate changes resent within ten minutes, so they cannot cause key violations or overwrite newer values."""
    workspace = Workspace(spark, data_dir, out_dir)
    deduplicator = ResendDeduplicator(
        workspace.out / "user_changes", workspace.checkpoint
    )
    deduplicator.follow(workspace.playback("user_changes"))
    return with_user_id(deduplicator.clean.read()).select(
        "seq", "user_id", "op", "event_ms"
    )


@job
def stream_reorder_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit each user's changes in event-time order, routing those over five seconds late to ``late_changes``."""
    workspace = Workspace(spark, data_dir, out_dir)
    reorderer = EventTimeReorderer(
        workspace.out / "ordered_changes",
        workspace.out / "late_changes",
        workspace.checkpoint,
    )
    reorderer.follow(workspace.playback("user_changes"))
    reorderer.flush()
    changes = reorderer.ordered.read().unionByName(
        reorderer.late.read(), allowMissingColumns=True
    )
    return changes.selectExpr(
        "seq", "user_id", "event_ms", "release_pos IS NULL AS is_late", "release_pos"
    )


@job
def stream_match_late_creates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match updates and deletes to a create that arrived up to ten minutes after them, so they can be retried."""
    workspace = Workspace(spark, data_dir, out_dir)
    matcher = LateCreateMatcher(workspace.out / "retries", workspace.checkpoint)
    matcher.follow(workspace.playback("user_changes"))
    return matcher.retries.read().select(
        "seq", "user_id", "op", "create_seq", "waited_ms"
    )


@job
def stream_upsert_latest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a last-write-wins replica that tolerates out-of-order changes and stores deletes as tombstones."""
    workspace = Workspace(spark, data_dir, out_dir)
    replicator = LastWriteWinsReplica(
        workspace.out / "replica",
        workspace.checkpoint,
        start=workspace.table("enriched_user"),
    )
    replicator.follow(workspace.playback("user_changes"))
    return replicator.replica.read().select("user_id", "name", "deleted", "version_ms")


@job
def stream_enrich_from_prefetch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich the feed with lookup data as of the last hour boundary, and flag changes that received a stale value."""
    workspace = Workspace(spark, data_dir, out_dir)
    enricher = PrefetchEnricher(
        lambda: workspace.table("user_lookup"),
        workspace.out / "enriched_changes",
        workspace.checkpoint,
    )
    enricher.follow(workspace.playback("user_changes"))
    return enricher.enriched.read().select("seq", "user_id", "enriched_data", "stale")
