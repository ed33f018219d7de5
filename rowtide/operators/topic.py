"""Topic partition routing, and reports on topic contents and health."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowtide.functions.routing import partition_for
from rowtide.functions.times import millis_between
from rowtide.operators import envelopes
from rowtide.operators.timeline import Timeline, count

# Sort columns that define the arrival order of records across partitions.
ARRIVAL_ORDER = ("appended_at", "partition_id", "log_offset")


def route_by_key(records: DataFrame, num_partitions: int) -> DataFrame:
    """Derive ``partition_id`` from ``msg_key`` so that a user's records go to the same partition."""
    return records.withColumn("partition_id", partition_for("msg_key", num_partitions))


def assign_offsets(records: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a zero-based ``log_offset`` within each partition. Large partitions are numbered in parallel."""
    return (
        Timeline.of(records, ["partition_id"], order_by)
        .look_back(log_offset=count())
        .rows
    )


def misrouted_records(records: DataFrame, num_partitions: int) -> DataFrame:
    """Return the records whose partition or key does not match the user ID in their payload."""
    return (
        envelopes.with_routing_key(records, "msg_value", "user_id")
        .where("user_id IS NOT NULL")
        .withColumn("expected_partition", partition_for("user_id", num_partitions))
        .selectExpr(
            "partition_id",
            "log_offset",
            "user_id",
            "expected_partition",
            "partition_id <> expected_partition AS wrong_partition",
            "NOT msg_key <=> user_id AS wrong_key",
        )
        .where("wrong_partition OR wrong_key")
        .distinct()
    )


def summarize_unknown_fields(records: DataFrame) -> DataFrame:
    """Report schema drift in well-formed envelopes: record count and first and last occurrence per unknown field."""
    unknown_field_structs = (
        f"struct('{section}' AS place, {envelopes.unknown_fields_of(section)} AS names)"
        for section in envelopes.KNOWN_FIELDS
    )
    return (
        envelopes.decode(records)
        .where("well_formed")
        .selectExpr(
            *ARRIVAL_ORDER, f"inline(array({', '.join(unknown_field_structs)}))"
        )
        .selectExpr(*ARRIVAL_ORDER, "place", "explode(names) AS field_name")
        .distinct()
        .groupBy("place", "field_name")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("min(appended_at) AS first_seen"),
            F.expr("max(appended_at) AS last_seen"),
        )
    )


def partition_load(records: DataFrame, partitions: DataFrame) -> DataFrame:
    """Compute each partition's size, most frequent key, and load relative to the mean."""
    key_stats = (
        records.selectExpr(
            "partition_id", "log_offset", "msg_key", "octet_length(msg_value) AS bytes"
        )
        .distinct()
        .groupBy("partition_id", "msg_key")
        .agg(F.expr("count(*) AS records"), F.expr("sum(bytes) AS bytes"))
    )
    partition_stats = key_stats.groupBy("partition_id").agg(
        F.expr("sum(records) AS records"),
        F.expr("sum(bytes) AS value_bytes"),
        F.expr("count(msg_key) AS distinct_keys"),
        F.expr(
            "min_by(msg_key, struct(-records, msg_key)) FILTER (WHERE msg_key IS NOT NULL) AS top_key"
        ),
        F.expr("max(records) FILTER (WHERE msg_key IS NOT NULL) AS top_key_records"),
    )
    return (
        partition_stats.join(partitions.select("partition_id"), "partition_id", "full")
        .fillna(0)
        .withColumn(
            "load_ratio",
            F.try_divide("records", F.avg("records").over(_build_global_window())),
        )
    )


def consumer_lag(records: DataFrame, partitions: DataFrame) -> DataFrame:
    """Compute each partition's backlog at or above ``committed_offset`` and the age of its oldest pending record."""
    pending_filter = (
        "FILTER (WHERE committed_offset IS NULL OR log_offset >= committed_offset)"
    )
    # Safe to broadcast: the partition list is set by the topic configuration and does not grow with the data.
    backlog = (
        records.join(F.broadcast(partitions), "partition_id", "left")
        .groupBy("partition_id")
        .agg(
            F.expr(f"count(DISTINCT log_offset) {pending_filter} AS pending_records"),
            F.expr(f"min(log_offset) {pending_filter} AS next_offset"),
            F.expr(f"min(appended_at) {pending_filter} AS oldest_pending"),
            F.expr("max(appended_at) AS newest"),
        )
        .withColumn("newest", F.max("newest").over(_build_global_window()))
        .withColumn("lag_ms", millis_between("oldest_pending", "newest"))
        .drop("newest")
    )
    partition_lag = partitions.select("partition_id").join(
        backlog, "partition_id", "left"
    )
    return partition_lag.fillna(0, ["pending_records", "lag_ms"])


def _build_global_window() -> WindowSpec:
    """Return an unpartitioned window, intended for summaries with one row per topic partition."""
    return Window.partitionBy()
