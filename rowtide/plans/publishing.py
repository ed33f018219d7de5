"""Jobs that publish changes to the topic and report on partitioning and consumer lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.location import Location
from rowtide.operators import envelopes, topic
from rowtide.operators.fingerprint import fingerprint
from rowtide.plans.workspace import Workspace, job
from rowtide.sinks import publisher
from rowtide.sources.change_files import numbered_lines, scan_files, write_files
from rowtide.sources.topics import FolderTopic

_RECORD_COLUMNS = ("partition_id", "log_offset", "msg_key", "msg_value")


def restore_exports(workspace: Workspace) -> Location:
    """Write the current ``change_lines`` table as JSON Lines files if not yet written, and return their directory."""
    lines = workspace.table("change_lines")
    if not (export_dir := workspace.out / "exports" / fingerprint(lines)).exists():
        write_files(lines, export_dir)
    return export_dir


def get_or_create_output_topic(workspace: Workspace) -> FolderTopic:
    return FolderTopic(workspace.out / "topic").create_if_missing(
        workspace.table("topic_partitions").count()
    )


@job
def read_change_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read exported files in parallel into a table of lines with file names and line numbers."""
    workspace = Workspace(spark, data_dir, out_dir)
    with numbered_lines(scan_files(restore_exports(workspace))) as lines:
        return workspace.save("lines", lines)


@job
def route_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the message key and partition for each exported line without publishing it (dry run)."""
    workspace = Workspace(spark, data_dir)
    keyed_lines = envelopes.with_routing_key(
        workspace.texts("change_lines"), "line_text", "msg_key"
    ).where("msg_key IS NOT NULL")
    return topic.route_by_key(
        keyed_lines, workspace.table("topic_partitions").count()
    ).drop("line_text")


@job
def publish_change_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish exported files to the topic, routing each user's changes to one partition in file order.

    Lines without a key are quarantined in ``set_aside``, and already published lines are skipped. Returns
    the records with their keys, partitions and offsets.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    return publisher.publish_files(
        restore_exports(workspace),
        get_or_create_output_topic(workspace),
        workspace.out / "set_aside",
    ).select(*_RECORD_COLUMNS)


@job
def publish_in_timestamp_order(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish exported lines sorted by event time, so that consumers do not receive them out of order."""
    workspace = Workspace(spark, data_dir, out_dir)
    lines = workspace.texts("change_lines")
    records = publisher.publish_lines(
        lines,
        get_or_create_output_topic(workspace),
        workspace.out / "set_aside",
        by_event_time=True,
    )
    return (
        envelopes.with_event_ms(records)
        .select(*_RECORD_COLUMNS, "event_ms")
        .fillna(0, ["event_ms"])
    )


@job
def repartition_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, partitions: int = 60
) -> DataFrame:
    """Copy the topic to one with more partitions, fixing incorrect keys. Returns old and new partitions and offsets."""
    workspace = Workspace(spark, data_dir, out_dir)
    target_topic = FolderTopic(workspace.out / "topic").create_if_missing(partitions)
    return publisher.republish(
        workspace.table("change_topic"), target_topic, workspace.out / "set_aside"
    ).selectExpr(
        "bigint(split_part(origin, ':', -2)) AS partition_id",
        "bigint(split_part(origin, ':', -1)) AS log_offset",
        "msg_key AS new_key",
        "partition_id AS new_partition",
        "log_offset AS new_offset",
    )


@job
def find_misrouted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with the wrong partition or key, for which per-user ordering is not guaranteed."""
    workspace = Workspace(spark, data_dir)
    return topic.misrouted_records(
        workspace.texts("change_topic"), workspace.table("topic_partitions").count()
    )


@job
def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skew across the topic's partitions and the hottest key in each."""
    workspace = Workspace(spark, data_dir)
    return topic.partition_load(
        workspace.table("change_topic"), workspace.table("topic_partitions")
    )


@job
def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag per partition: the number of unconsumed records and their age."""
    workspace = Workspace(spark, data_dir)
    return topic.consumer_lag(
        workspace.table("change_topic"), workspace.table("topic_partitions")
    )
