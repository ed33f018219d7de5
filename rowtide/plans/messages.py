"""Jobs that decode, validate, flatten and enrich raw change messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import changes, envelopes, topic
from rowtide.plans.workspace import Workspace, job

_TIME_COLUMNS = ["created_ms", "modified_ms", "event_ms"]


@job
def decode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode well-formed topic messages into before and after image columns. Missing timestamps default to 0."""

    def build_column_expr(side: str, name: str) -> str:
        field_path = f"{side}_image.{name}"
        return f"{f'nvl2({side}_image, coalesce({field_path}, 0), NULL)' if name in _TIME_COLUMNS else field_path} AS {side}_{name}"

    image_exprs = (
        build_column_expr(side, name)
        for side in envelopes.SIDES
        for name in envelopes.IMAGE_FIELDS.values()
    )
    records = (
        Workspace(spark, data_dir)
        .table("change_topic")
        .select("partition_id", "log_offset", "msg_value")
    )
    return (
        envelopes.decode(records.distinct())
        .where("well_formed")
        .selectExpr(
            "partition_id",
            "log_offset",
            "op",
            *image_exprs,
            "coalesce(event_ms, 0) AS event_ms",
        )
    )


@job
def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split topic records into accepted messages and dead letters, returning the latter with rejection reasons.

    Both are written in a single pass as the two partitions of the ``messages`` table.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    records = workspace.table("change_topic").distinct()
    validated = envelopes.decode(records).select(
        *records.columns, envelopes.defect().alias("reason")
    )
    classified = validated.withColumn(
        "kind", F.expr("if(reason IS NULL, 'accepted', 'dead_letter')")
    )
    messages = workspace.save("messages", classified, partition_by=["kind"])
    return messages.where("kind = 'dead_letter'").select(
        "partition_id", "log_offset", "reason", "msg_value"
    )


@job
def detect_unknown_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: fields outside the expected schema, how often they occur and when they first appeared."""
    return topic.summarize_unknown_fields(
        Workspace(spark, data_dir).texts("change_topic")
    )


@job
def validate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return decoded changes that are invalid due to an unknown operation, missing image or missing user ID."""
    validated = (
        Workspace(spark, data_dir)
        .table("user_changes")
        .withColumn("reason", changes.defect_reason())
    )
    return (
        validated.where("reason IS NOT NULL")
        .select("seq", "batch_id", "op", "reason")
        .distinct()
    )


@job
def flatten_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each decoded change to its effective row image. Missing timestamps default to 0."""
    flattened = changes.flatten_changes(
        Workspace(spark, data_dir).table("user_changes")
    )
    return (
        flattened.select("seq", "batch_id", "op", "user_id", "name", *_TIME_COLUMNS)
        .fillna(0, _TIME_COLUMNS)
        .distinct()
    )


@job
def enrich_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default enrichment to flattened changes, producing the change log that sinks consume."""
    return changes.enrich_changes(flatten_changes(spark, data_dir))
