"""Initial load, reconciliation and repair of the user table from a full dump of the source system."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import (
    EPOCH,
    from_millis,
    instant,
    millis_or_default,
    utc_date,
)
from rowtide.operators.changes import as_writes, enrich_changes
from rowtide.schemas import USER_COLUMNS


def find_invalid_rows(dump: DataFrame) -> DataFrame:
    """Return the dump rows that violate a table constraint, with the ``reason``."""
    return (
        _to_create_changes(dump)
        .where("violation IS NOT NULL")
        .selectExpr(*dump.columns, "violation AS reason")
        .distinct()
    )


def get_latest_source_rows(dump: DataFrame) -> DataFrame:
    """Return the latest valid row for each user. Missing timestamps default to 0."""
    version = "struct(coalesce(modified_ms, 0) AS modified_ms, coalesce(created_ms, 0) AS created_ms, name)"
    valid_rows = _to_create_changes(dump).where("violation IS NULL")
    return (
        valid_rows.groupBy("user_id")
        .agg(F.expr(f"max({version}) AS newest"))
        .select("user_id", "newest.*")
    )


def build_initial_load(dump: DataFrame, loaded_at: datetime) -> DataFrame:
    """Build the user table from the dump. Missing timestamps default to ``loaded_at``."""
    return _to_create_changes(get_latest_source_rows(dump), loaded_at).select(
        *USER_COLUMNS
    )


def reconcile_users(dump: DataFrame, target: DataFrame) -> DataFrame:
    """Compare source and target, returning each user in either with both images, a ``verdict`` and creation month."""
    verdict = f"""CASE WHEN stored IS NULL THEN 'missing_in_target'
                       WHEN source IS NULL THEN 'missing_in_source'
                       WHEN source.name <> stored.name THEN 'name_differs'
                       WHEN {_build_time_mismatch_sql("created_ms")} OR {_build_time_mismatch_sql("modified_ms")} THEN 'time_differs'
                       ELSE 'equal' END"""
    return (
        _join_source_and_target(dump, target)
        .withColumn(
            "created",
            from_millis(
                f"coalesce(stored.created_ms, {millis_or_default('source.created_ms', 'NULL')})"
            ),
        )
        .withColumns(
            {
                "verdict": F.expr(verdict),
                "created_month": F.trunc(utc_date("created"), "month"),
            }
        )
        .drop("created")
    )


def build_repair_changes(
    dump: DataFrame, target: DataFrame, event_time: datetime
) -> DataFrame:
    """Build the changes that sync the target table with the dump, numbered per user by ``step_no``.

    Updates preserve the creation time, so correcting it requires a delete and a create. Event time advances by
    one millisecond per step, so arrival-order and event-time replays agree. Timestamps missing from the source
    fall back to those of the target row.
    """
    ops = f"""CASE WHEN stored IS NULL THEN array('c')
                   WHEN source IS NULL THEN array('d')
                   WHEN {_build_time_mismatch_sql("created_ms")} THEN array('d', 'c')
                   WHEN source.name <> stored.name OR {_build_time_mismatch_sql("modified_ms")} THEN array('u') END"""
    time_exprs = (
        f"{millis_or_default(f'source.{col}', f'stored.{col}')} AS {col}"
        for col in ("created_ms", "modified_ms")
    )
    return (
        _join_source_and_target(dump, target)
        .selectExpr("*", f"posexplode({ops}) AS (step, op)")
        .selectExpr(
            "user_id",
            "step + 1 AS step_no",
            "op",
            "if(op = 'c', NULL, stored) AS before_image",
            f"if(op = 'd', NULL, struct(user_id, source.name, {', '.join(time_exprs)})) AS after_image",
            f"unix_millis({instant(event_time)}) + step AS event_ms",
        )
    )


def _join_source_and_target(dump: DataFrame, target: DataFrame) -> DataFrame:
    source_images = get_latest_source_rows(dump).selectExpr(
        "user_id", "struct(user_id, name, created_ms, modified_ms) AS source"
    )
    target_images = target.selectExpr(
        "user_id",
        """struct(user_id, name, unix_millis(created_timestamp) AS created_ms,
                  unix_millis(last_modified_timestamp) AS modified_ms) AS stored""",
    )
    return source_images.join(target_images, "user_id", "full")


def _build_time_mismatch_sql(time_column: str) -> str:
    return f"(source.{time_column} NOT IN (0, stored.{time_column}))"


def _to_create_changes(users: DataFrame, event_time: datetime = EPOCH) -> DataFrame:
    return as_writes(
        enrich_changes(users).selectExpr(
            "*", "'c' AS op", f"unix_millis({instant(event_time)}) AS event_ms"
        )
    )
