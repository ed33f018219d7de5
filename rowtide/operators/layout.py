"""Schema, key and envelope decoding definitions for synced tables."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.functions import json_values as js
from rowtide.functions.rules import IS_KNOWN_OP
from rowtide.functions.times import VALID_EPOCH_MS_RANGE
from rowtide.operators import envelopes
from rowtide.operators.changes import FLAT_COLUMNS, as_writes, flatten_and_enrich
from rowtide.schemas import ENRICHED_USER_SCHEMA, USER_COLUMNS

# Metadata columns that the pipeline attaches to rows during processing.
_RESERVED_COLUMNS = """
    appended_at changed defect event_ms event_time existed log_offset msg_key msg_value op outcome partition_id patch
    present reason row stored violation
""".split()


@dataclass(frozen=True)
class TableLayout:
    """The layout of a keyed table whose row images match ``schema`` and are stored without transformation.

    Updates do not modify ``insert_only`` columns. ``event_time`` names the event-time column; if unset, the
    envelope timestamp is used. Timestamps in row images are ISO-8601 strings.
    """

    schema: str
    key: Sequence[str]
    insert_only: Sequence[str] = ()
    event_time: str | None = None

    @cached_property
    def columns(self) -> tuple[str, ...]:
        columns = tuple(StructType.fromDDL(self.schema).names)
        if invalid_names := [
            name
            for name in columns
            if name.lower() in _RESERVED_COLUMNS
            or not re.fullmatch(r"[A-Za-z]\w*", name)
        ]:
            raise ValueError(f"{invalid_names[0]!r} cannot be the name of a column")
        if not self.key or not {*self.key, *self.insert_only, self.event_time} <= {
            *columns,
            None,
        }:
            raise ValueError(
                "the key, the insert-only columns and the event time must be columns of the schema"
            )
        return columns

    @property
    def updated(self) -> tuple[str, ...]:
        """The columns that an update overwrites."""
        return tuple(
            column
            for column in self.columns
            if column not in (*self.key, *self.insert_only)
        )

    @property
    def lacks_key(self) -> str:
        return " OR ".join(f"{column} IS NULL" for column in self.key)

    @property
    def change_columns(self) -> tuple[str, ...]:
        """The columns of a flattened change."""
        return ("op", *self.columns, "event_ms")

    def decode(self, records: DataFrame) -> DataFrame:
        """Decode each record, adding the ``change_columns`` and a ``defect`` reason that is null for valid records."""
        image_schema = f"struct<{self.schema}>"
        envelope = f"from_json(msg_value, 'op string, before {image_schema}, after {image_schema}, _corrupt_record string')"
        envelope_ms = js.parse_epoch_millis(
            f"try_variant_get(parsed, {envelopes.path('timestamp')}, 'string')",
            iso=True,
        )
        known_fields = {
            "envelope": envelopes.ENVELOPE_FIELDS,
            **dict.fromkeys(envelopes.SIDES, self.columns),
        }
        has_unknown_fields = " OR ".join(
            f"size({envelopes.unknown_fields_of(*entry)}) > 0"
            for entry in known_fields.items()
        )
        is_malformed = f"""NOT {js.is_single_json_value("parsed", "msg_value")} OR {envelopes.fields_of("envelope")} IS NULL
                        OR _envelope._corrupt_record IS NOT NULL"""
        defect = f"""CASE WHEN {is_malformed} THEN 'malformed' WHEN {has_unknown_fields} THEN 'unknown_field'
                          WHEN NOT {IS_KNOWN_OP} THEN 'bad_op' WHEN _image IS NULL THEN 'no_image' END AS defect"""
        event_ms = (
            f"unix_millis(_image.{self.event_time})" if self.event_time else envelope_ms
        )
        return (
            envelopes.computed_once(envelopes.parse(records), {"_envelope": envelope})
            .selectExpr(
                "*",
                "_envelope.op",
                "coalesce(_envelope.after, _envelope.before) AS _image",
            )
            .selectExpr(
                *records.columns, "op", "_image.*", f"{event_ms} AS event_ms", defect
            )
        )

    def as_writes(self, changes: DataFrame) -> DataFrame:
        """Return flattened changes with the table's columns and any constraint ``violation``."""
        return changes.withColumn("violation", F.expr("string(NULL)"))

    def storing(self, valid_ms_range: range) -> TableLayout:
        """Return the layout for a target that only supports timestamps in ``valid_ms_range``."""
        return self


@dataclass(frozen=True)
class UserLayout(TableLayout):
    """The user table layout, with its own envelope field names, enrichment, timestamp defaults and constraints."""

    schema: str = ENRICHED_USER_SCHEMA
    key: Sequence[str] = ("user_id",)
    insert_only: Sequence[str] = ("created_timestamp",)
    storable_ms: range = VALID_EPOCH_MS_RANGE

    columns = USER_COLUMNS
    change_columns = FLAT_COLUMNS

    def decode(self, records: DataFrame) -> DataFrame:
        return flatten_and_enrich(envelopes.decode(records)).withColumn(
            "defect", envelopes.defect()
        )

    def as_writes(self, changes: DataFrame) -> DataFrame:
        return as_writes(changes, self.storable_ms)

    def storing(self, valid_ms_range: range) -> TableLayout:
        return UserLayout(storable_ms=valid_ms_range)


USER_LAYOUT = UserLayout()
