"""Publish change messages to a topic, keyed by user so that each user's changes stay ordered in one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.caching import cached
from rowtide.location import Location
from rowtide.operators import envelopes
from rowtide.operators.changes import with_user_id
from rowtide.operators.topic import ARRIVAL_ORDER, route_by_key
from rowtide.sinks.manifest import Manifest
from rowtide.sinks.tables import VersionedTable
from rowtide.sources.change_files import numbered_lines, scan_files
from rowtide.sources.topics import Topic

_FILE_ORDER = ("file_name", "line_no")


def publish_files(
    source_dir: Location,
    topic: Topic,
    rejects_dir: Location,
    by_event_time: bool = False,
) -> DataFrame:
    """Publish the export lines in ``source_dir`` unchanged, and return the topic's records with their offsets.

    Lines are sent in file order and only their key is parsed; lines without a key are written to ``rejects_dir``.
    With ``by_event_time``, lines are sent in event-time order and malformed lines are also rejected.

    Publishing is idempotent. If an export was appended to, only its new lines are sent; a different export with a
    known name is sent in full. A manifest tracks this, so existing records are read only for failure recovery.
    """
    with numbered_lines(
        _route_lines(scan_files(source_dir), topic, by_event_time)
    ) as lines:
        return _send_lines(lines, topic, rejects_dir, by_event_time)


def publish_lines(
    lines: DataFrame, topic: Topic, rejects_dir: Location, by_event_time: bool = False
) -> DataFrame:
    """Like :func:`publish_files`, but for a DataFrame of lines with ``file_name`` and ``line_no`` columns."""
    with cached(_route_lines(lines, topic, by_event_time)) as routed:
        return _send_lines(routed, topic, rejects_dir, by_event_time)


def republish(records: DataFrame, topic: Topic, rejects_dir: Location) -> DataFrame:
    """Copy records from one topic to another in arrival order, rekeyed by the user in the message value."""
    renames = {column: f"former_{column}" for column in ARRIVAL_ORDER}
    deduplicated = records.select(*ARRIVAL_ORDER, "topic", "msg_value").distinct()
    messages = (
        envelopes.with_routing_key(deduplicated, "msg_value", "msg_key")
        .withColumn("origin", F.expr("concat_ws(':', topic, partition_id, log_offset)"))
        .withColumn("reason", F.expr("if(msg_key IS NULL, 'no_key', NULL)"))
        .withColumnsRenamed(renames)
        .drop("topic")
    )
    with cached(route_by_key(messages, topic.partition_count())) as routed:
        return _send(routed, list(renames.values()), topic, rejects_dir)


def _route_lines(lines: DataFrame, topic: Topic, by_event_time: bool) -> DataFrame:
    if by_event_time:
        keyed = with_user_id(envelopes.decode(lines, "line_text")).selectExpr(
            *lines.columns,
            "user_id AS msg_key",
            "coalesce(event_ms, 0) AS event_ms",
            "CASE WHEN NOT well_formed THEN 'malformed' WHEN user_id IS NULL THEN 'no_key' END AS reason",
        )
    else:
        keyed = envelopes.with_routing_key(lines, "line_text", "msg_key")
        keyed = keyed.withColumn(
            "reason", F.expr("if(msg_key IS NULL, 'no_key', NULL)")
        )
    return route_by_key(keyed, topic.partition_count()).withColumnRenamed(
        "line_text", "msg_value"
    )


def _send_lines(
    lines: DataFrame, topic: Topic, rejects_dir: Location, by_event_time: bool
) -> DataFrame:
    order_by = ("event_ms", *_FILE_ORDER) if by_event_time else _FILE_ORDER
    with Manifest(topic.manifest_folder(rejects_dir.parent)).publishing(lines) as (
        new_lines,
        needs_dedup,
    ):
        return _send(new_lines, order_by, topic, rejects_dir, check_topic=needs_dedup)


def _send(
    messages: DataFrame,
    order_by: Sequence[str],
    topic: Topic,
    rejects_dir: Location,
    check_topic: bool = True,
) -> DataFrame:
    """Send the messages with no rejection ``reason`` and add the rest to the rejects table.

    With ``check_topic``, skip messages that the topic already contains with the same ``origin`` and value.
    """
    rejects_table = VersionedTable(rejects_dir)
    rejected = messages.where("reason IS NOT NULL")
    rejected = rejected.select("origin", "msg_value", "reason")
    if not rejects_table.versions():
        rejects_table.replace(rejected.hint("rebalance"))
    elif not rejected.isEmpty():
        rejects_table.replace(rejected.union(rejects_table.read()).distinct())

    accepted = messages.where("reason IS NULL")
    if check_topic:
        accepted = accepted.join(topic.read(), ["origin", "msg_value"], "left_anti")
    topic.send(accepted, order_by)
    return topic.read()
