"""Flatten and enrich change events that have before and after row images."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions import rules
from rowtide.functions.times import VALID_EPOCH_MS_RANGE, from_millis, millis_or_default

FLAT_COLUMNS = (
    "op",
    "user_id",
    "name",
    "enriched_data",
    "created_ms",
    "modified_ms",
    "event_ms",
)


def image_field(field: str) -> Column:
    """Return ``field`` from the after image, or from the before image if there is no after image.

    The fallback applies to the whole image, so a null field never falls back to the other image.
    """
    return F.expr(f"if(after_image IS NULL, before_image.{field}, after_image.{field})")


def defect_reason() -> Column:
    """Return the reason a decoded change is invalid regardless of table state, or null if it is valid."""
    return (
        F.when(~F.expr(rules.IS_KNOWN_OP), "bad_op")
        .when(F.expr("before_image IS NULL AND after_image IS NULL"), "no_image")
        .when(image_field("user_id").isNull(), "null_key")
    )


def with_user_id(changes: DataFrame) -> DataFrame:
    return changes.withColumn("user_id", image_field("user_id"))


def filter_keyed_changes(changes: DataFrame) -> DataFrame:
    """Add ``user_id`` and drop changes where it is null."""
    return with_user_id(changes).where("user_id IS NOT NULL")


def flatten_changes(changes: DataFrame) -> DataFrame:
    """Add the four fields of each change's row image as top-level columns."""
    fields = ("user_id", "name", "created_ms", "modified_ms")
    return changes.withColumns({field: image_field(field) for field in fields})


def enrich_changes(
    flat_changes: DataFrame, enrichment: Column | None = None
) -> DataFrame:
    """Add ``enriched_data`` to every flattened change, including deletes."""
    return flat_changes.withColumn(
        "enriched_data",
        rules.default_enrichment() if enrichment is None else enrichment,
    )


def flatten_and_enrich(changes: DataFrame) -> DataFrame:
    """Flatten changes and apply the default enrichment."""
    return enrich_changes(flatten_changes(changes))


def as_writes(
    flat_changes: DataFrame, valid_ms_range: range = VALID_EPOCH_MS_RANGE
) -> DataFrame:
    """Add the target timestamp columns and any constraint ``violation`` to each enriched change.

    Missing row timestamps default to event time rather than processing time, so replays are deterministic.
    """
    created_ms, modified_ms = (
        millis_or_default(column, "coalesce(event_ms, 0)")
        for column in ("created_ms", "modified_ms")
    )
    in_range = f"BETWEEN {valid_ms_range[0]} AND {valid_ms_range[-1]}"
    range_violation = f"if({modified_ms} {in_range} AND (op = 'u' OR {created_ms} {in_range}), NULL, 'time_out_of_range')"
    return flat_changes.withColumns(
        {
            "created_timestamp": from_millis(created_ms),
            "last_modified_timestamp": from_millis(modified_ms),
            "violation": F.coalesce(rules.first_violation(), F.expr(range_violation)),
        }
    )
