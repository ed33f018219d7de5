"""Handle producer schema drift: detect envelope schema versions and read them all into one table."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.functions import json_values as js
from rowtide.functions.rules import IS_KNOWN_OP
from rowtide.operators import envelopes
from rowtide.operators.replay import CREATES_ROW, WRITES_ROW_CONDITION, Replay
from rowtide.schemas import USER_COLUMNS

# Column types from narrowest to widest, with the JSON types each accepts. Anything else falls back to string.
_JSON_TYPES_BY_COLUMN_TYPE = {
    "boolean": {"boolean"},
    "bigint": {"whole"},
    "double": {"whole", "decimal"},
}

# Prevent unbounded schema growth when a producer sends data as field names. Fields beyond this limit
# are stored by name in a single map column.
MAX_ADDED_COLUMNS = 200
OTHER_FIELDS_COLUMN = "other_fields"
# Only camelCase and snake_case names get a column. Others, which may differ only by a dot or by case, go to the map.
SIMPLE_NAME_PATTERN = r"\A[a-z]([A-Za-z0-9]*|[a-z0-9_]*)(?![\s\S])"


def build_text_patch(fields: list[str]) -> Column:
    """Build a decoded envelope's ``patch`` for optional text fields: a string sets a field and JSON null clears it."""

    def field_patch_sql(side: str, name: str) -> str:
        json_path = envelopes.path(side, name)
        value = f"struct(try_variant_get(parsed, {json_path}, 'string') AS value)"
        return f"if({js.type_at('parsed', json_path)} IN ('STRING', 'VOID'), {value}, NULL)"

    patches = (
        f"if(after_image IS NULL, {field_patch_sql('before', name)}, {field_patch_sql('after', name)}) AS `{name}`"
        for name in fields
    )
    return F.expr(f"struct({', '.join(patches)})")


def envelope_versions(records: DataFrame) -> DataFrame:
    """Return one row per envelope schema (``shape``, its field names and types), with an ``example`` record."""
    return (
        envelopes.parse(records)
        .where(js.is_single_json_value("parsed", "msg_value"))
        .groupBy(F.expr(f"{js.type_at('parsed', envelopes.path())} AS shape"))
        .agg(
            F.expr("count(DISTINCT partition_id, log_offset) AS records"),
            F.expr("min(appended_at) AS first_seen"),
            F.expr("max(appended_at) AS last_seen"),
            F.expr("min(struct(msg_value, msg_key)) AS example"),
        )
        .where("shape LIKE 'OBJECT%'")
    )


def merge_envelope_versions(versions: DataFrame) -> DataFrame:
    """Merge envelope version summaries from multiple batches into one row per schema."""
    aggregates = ("sum(records)", "min(first_seen)", "max(last_seen)", "min(example)")
    return (
        versions.groupBy("shape").agg(*map(F.expr, aggregates)).toDF(*versions.columns)
    )


@dataclass
class FieldMapping:
    """A mapping from producer fields to expected fields and added columns.

    ``renamed`` maps source names to expected names for each location (envelope or image). ``added`` maps new image
    fields to columns, and ``kinds`` tracks the value types observed in each of those columns. If ``keeps_others``
    is set, all remaining image fields are stored as strings in the ``other_fields`` map column.
    """

    renamed: dict[str, dict[str, str]] = field(default_factory=dict)
    added: dict[str, str] = field(default_factory=dict)
    kinds: dict[str, list[str]] = field(default_factory=dict)
    keeps_others: bool = False

    @classmethod
    def for_table(cls, schema: StructType) -> FieldMapping:
        """Create an initial mapping from a table's schema, so previously added columns never get a narrower type."""
        added_columns = (
            column
            for column in schema
            if column.name not in (*USER_COLUMNS, OTHER_FIELDS_COLUMN)
        )
        types = {
            column.name: column.dataType.simpleString() for column in added_columns
        }
        kinds = {
            name: sorted(_JSON_TYPES_BY_COLUMN_TYPE.get(dtype, {"text"}))
            for name, dtype in types.items()
        }
        return cls(kinds=kinds, keeps_others=OTHER_FIELDS_COLUMN in schema.names)

    @property
    def column_types(self) -> dict[str, str]:
        """The narrowest compatible type for each added column that has had a non-null value."""
        types = {
            column: next(
                (
                    dtype
                    for dtype, accepted in _JSON_TYPES_BY_COLUMN_TYPE.items()
                    if accepted >= set(kinds)
                ),
                "string",
            )
            for column, kinds in self.kinds.items()
            if kinds
        }
        return types | (
            {OTHER_FIELDS_COLUMN: "map<string, string>"} if self.keeps_others else {}
        )

    def rename(self, fields: Iterable[Row]) -> None:
        """Map ``fields`` to their expected names, replacing any previous renames."""
        self.renamed = {"envelope": {}, "image": {}}
        for row in fields:
            self.renamed[row.place][row.name] = row.agreed

    def add(self, fields: Iterable[Row]) -> None:
        """Assign columns to image fields, up to ``MAX_ADDED_COLUMNS``, and record their value types."""
        for row in fields:
            if row.name in self.added or (
                len(self.added) < MAX_ADDED_COLUMNS
                and re.match(SIMPLE_NAME_PATTERN, row.name)
            ):
                column = self.added.setdefault(
                    row.name, _normalize_column_name(row.name)
                )
                self.kinds[column] = sorted({*self.kinds.get(column, ()), *row.kinds})
            else:
                self.keeps_others = True

    def read(self, records: DataFrame) -> DataFrame:
        """Parse envelopes of any version into flattened changes, with a ``defect`` and a ``patch`` of added columns.

        Expected fields are coerced from any type that preserves their meaning, such as an ISO timestamp string.
        """
        field_exprs = {
            "op": "string(_op)",
            "event_ms": js.parse_epoch_millis("string(_event_ms)", iso=True),
        }
        for column in envelopes.IMAGE_FIELDS.values():
            scalar = f"if(schema_of_variant(_{column}) RLIKE '^(OBJECT|ARRAY)', NULL, string(_{column}))"
            field_exprs[column] = (
                js.parse_epoch_millis(f"string(_{column})", iso=True)
                if column.endswith("_ms")
                else scalar
            )

        parse_failed = " OR ".join(
            f"({name} IS NULL AND _{name} IS NOT NULL AND NOT is_variant_null(_{name}))"
            for name in (*field_exprs, *envelopes.SIDES)
        )
        defect_sql = f"""CASE WHEN envelope IS NULL OR {parse_failed} THEN 'malformed'
                          WHEN {IS_KNOWN_OP} AND image IS NULL THEN 'no_image' ELSE defect END AS defect"""
        typed_df = envelopes.computed_once(self._with_sent_values(records), field_exprs)
        return typed_df.select(
            *records.drop("defect").columns,
            *field_exprs,
            F.expr(defect_sql),
            *self._patch(),
        )

    def uses(self, records: DataFrame, fields: Iterable[Row]) -> DataFrame:
        """Add each record's ``user_id`` and a ``uses`` flag indicating whether it contains any of ``fields``."""
        has_field = [
            F.try_element_at(row.place, F.lit(row.name)).isNotNull() for row in fields
        ]
        user_id = F.expr("string(_user_id) AS user_id")
        has_any_field = F.array_max(F.array(*has_field)).alias("uses")
        return self._with_sent_values(records).select(
            *records.columns, user_id, has_any_field
        )

    def _with_sent_values(self, records: DataFrame) -> DataFrame:
        """Add the ``envelope`` and ``image`` maps, and each expected field's raw value as a variant ``_<name>``."""
        envelope_sql = f"if({js.is_single_json_value('parsed', 'msg_value')}, {envelopes.fields_of('envelope')}, NULL)"
        envelope_fields = {
            "_op": "op",
            "_before": "before",
            "_after": "after",
            "_event_ms": "timestamp",
        }
        image_fields = {
            f"_{column}": name for name, column in envelopes.IMAGE_FIELDS.items()
        }
        images = {side: js.fields_at(f"_{side}", "'$'") for side in envelopes.SIDES}
        return (
            envelopes.parse(records)
            .withColumn("envelope", F.expr(envelope_sql))
            .withColumns(
                {
                    column: self._sent("envelope", name)
                    for column, name in envelope_fields.items()
                }
            )
            .transform(envelopes.computed_once, images)
            .withColumn("image", F.coalesce("after", "before"))
            .withColumns(
                {
                    column: self._sent("image", name)
                    for column, name in image_fields.items()
                }
            )
        )

    def _sent(self, location: str, expected_name: str) -> Column:
        aliases = (
            name
            for name, target in self.renamed[location].items()
            if target == expected_name
        )
        return _coalesce_fields(location, [expected_name, *aliases])

    def _patch(self) -> list[Column]:
        def build_patch(column: str, column_type: str) -> Column:
            raw_value = _coalesce_fields(
                "image",
                [name for name, target in self.added.items() if target == column],
            )
            return F.when(
                raw_value.isNotNull(),
                F.struct(raw_value.try_cast(column_type).alias("value")),
            ).alias(column)

        patches = [
            build_patch(column, dtype)
            for column, dtype in self.column_types.items()
            if column in self.added.values()
        ]
        if self.keeps_others:
            mapped = [*envelopes.IMAGE_FIELDS, *self.renamed["image"], *self.added]
            unmapped = F.map_filter("image", lambda name, _: ~name.isin(mapped)).cast(
                "map<string, string>"
            )
            patches.append(F.struct(unmapped.alias("value")).alias(OTHER_FIELDS_COLUMN))
        return [F.struct(*patches).alias("patch")] if patches else []


class ReplayWithOtherFields(Replay):
    """A replay that patches the ``other_fields`` map per key, treating each entry like a separate column."""

    def delta(self) -> DataFrame:
        writes = self.steps.where(WRITES_ROW_CONDITION).rows.withColumn(
            "place", F.expr(self.steps.position)
        )
        entries = (
            writes.selectExpr(
                "user_id", "place", f"explode(patch.{OTHER_FIELDS_COLUMN}.value)"
            )
            .groupBy("user_id", "key")
            .agg(F.expr("max_by(value, place) AS value"), F.expr("max(place) AS place"))
            .join(
                writes.where(CREATES_ROW)
                .groupBy("user_id")
                .agg(F.expr("max(place) AS created")),
                "user_id",
            )
            .where("place >= created AND value IS NOT NULL")
        )
        other_fields = F.map_from_entries(
            F.sort_array(F.collect_list(F.struct("key", "value")))
        ).alias(OTHER_FIELDS_COLUMN)
        return (
            super()
            .delta()
            .drop(OTHER_FIELDS_COLUMN)
            .join(entries.groupBy("user_id").agg(other_fields), "user_id", "left")
        )


def _coalesce_fields(map_column: str, names: list[str]) -> Column:
    return F.coalesce(*(F.try_element_at(map_column, F.lit(name)) for name in names))


def _normalize_column_name(name: str) -> str:
    """Convert a name to snake_case so both spellings share a column. Prefix it if it collides with a built-in one."""
    column = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()
    return (
        f"field_{column}" if column in (*USER_COLUMNS, OTHER_FIELDS_COLUMN) else column
    )
