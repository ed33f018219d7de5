"""Encode and decode the JSON envelope of a change event.

::

    {"op": "u",
     "before": {"userId": "7", "name": "Ada", "createdTimestamp": 1000, "lastModifiedTimestamp": 1000},
     "after": {"userId": "7", "name": "Ada L.", "createdTimestamp": 1000, "lastModifiedTimestamp": 2000},
     "timestamp": 2000}

Any field may be missing or null. Timestamps are integer epoch milliseconds, optionally quoted, and ``timestamp`` may
also be an ISO-8601 instant. Extra fields are flagged as *unknown*; any other deviation makes the envelope *malformed*.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions import json_values as js
from rowtide.operators import changes

# Field names in the producer contract. Image fields are mapped to their column names.
ENVELOPE_FIELDS = ("op", "before", "after", "timestamp")
IMAGE_FIELDS = {
    "userId": "user_id",
    "name": "name",
    "createdTimestamp": "created_ms",
    "lastModifiedTimestamp": "modified_ms",
}
SIDES = ("before", "after")
KNOWN_FIELDS = {
    "envelope": ENVELOPE_FIELDS,
    "before": tuple(IMAGE_FIELDS),
    "after": tuple(IMAGE_FIELDS),
}

_RAW_IMAGE_SCHEMA = f"struct<{', '.join(f'{field}: string' for field in IMAGE_FIELDS)}>"
_RAW_ENVELOPE_SCHEMA = f"struct<op: string, before: {_RAW_IMAGE_SCHEMA}, after: {_RAW_IMAGE_SCHEMA}, timestamp: string>"


def path(*fields: str) -> str:
    """Return the JSON path of a field in the ``parsed`` column as a SQL string literal."""
    return f"'{'.'.join((js.ROOT, *fields))}'"


def fields_of(section: str) -> str:
    """Return SQL that extracts the fields of the envelope or a row image as a map of variants."""
    return js.fields_at("parsed", path() if section == "envelope" else path(section))


def unknown_fields_of(section: str, known_fields: Sequence[str] | None = None) -> str:
    """Return SQL that lists unknown field names in the envelope or a row image, or null if the image is missing."""
    quoted_names = ", ".join(map(repr, known_fields or KNOWN_FIELDS[section]))
    return f"array_except(map_keys({fields_of(section)}), array({quoted_names}))"


def parse(messages: DataFrame, text: str = "msg_value") -> DataFrame:
    """Parse the JSON in column ``text`` into the variant column ``parsed``. Duplicate keys take the last value.

    This enables duplicate keys for the whole session: Spark only has a session-level setting, read at execution time.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return computed_once(messages, {"parsed": js.parse_wrapped_json(text)})


def decode(messages: DataFrame, text: str = "msg_value") -> DataFrame:
    """Decode the envelopes in column ``text`` without dropping any rows.

    Adds ``parsed``, ``op``, ``before_image``, ``after_image``, ``event_ms``, ``has_unknown_fields`` and
    ``well_formed``. The other added columns are only meaningful when ``well_formed`` is true.
    """
    raw_df = computed_once(
        parse(messages, text),
        {"_spelled": f"try_variant_get(parsed, {path()}, '{_RAW_ENVELOPE_SCHEMA}')"},
    )
    checks = [
        "_spelled IS NOT NULL",
        js.is_single_json_value("parsed", text),
        f"(_spelled.op IS NULL OR {js.type_at('parsed', path('op'))} = 'STRING')",
        "(_spelled.timestamp IS NULL OR event_ms IS NOT NULL)",
        f"NOT {_has_decimal_time(text)}",
    ]
    typed_df = raw_df.selectExpr(
        "*",
        "_spelled.op AS op",
        f"{js.parse_epoch_millis('_spelled.timestamp', iso=True)} AS event_ms",
    )
    for side in SIDES:
        typed_df = computed_once(typed_df, {f"{side}_image": _typed_image(side, text)})
        checks.append(
            f"({side}_image IS NOT NULL OR {js.is_null_at('parsed', path(side))})"
        )
        checks += [
            f"(_spelled.{side}.{field} IS NULL OR {side}_image.{column} IS NOT NULL)"
            for field, column in IMAGE_FIELDS.items()
        ]
    has_unknown_fields = " OR ".join(
        f"(size({unknown_fields_of(section)}) > 0) IS TRUE" for section in KNOWN_FIELDS
    )
    validated_df = computed_once(typed_df, {"well_formed": " AND ".join(checks)})
    return validated_df.withColumn(
        "has_unknown_fields", F.expr(has_unknown_fields)
    ).drop("_spelled")


def defect(allow_unknown_fields: bool = False) -> Column:
    """Return the reason a decoded message is invalid regardless of table state, or null if it is valid."""
    unknown_field_clause = (
        "" if allow_unknown_fields else "WHEN has_unknown_fields THEN 'unknown_field'"
    )
    return F.coalesce(
        F.expr(
            f"CASE WHEN NOT well_formed THEN 'malformed' {unknown_field_clause} END"
        ),
        changes.defect_reason(),
    )


def with_routing_key(messages: DataFrame, text: str, key_column: str) -> DataFrame:
    """Add each message's user id as its routing key, or null if it has none. Other fields are not validated."""

    def extract_key(side: str) -> str:
        key_path = path(side, "userId")
        return js.validate_text(
            f"try_variant_get(parsed, {key_path}, 'string')", "parsed", key_path, text
        )

    key_expr = f"""CASE WHEN NOT {js.is_single_json_value("parsed", text)} THEN NULL
                   WHEN {js.is_null_at("parsed", path("after"))} THEN {extract_key("before")}
                   ELSE {extract_key("after")} END"""
    return computed_once(parse(messages, text), {key_column: key_expr}).drop("parsed")


def with_event_ms(messages: DataFrame, text: str = "msg_value") -> DataFrame:
    """Add only ``event_ms``, assuming the envelopes are well-formed."""
    event_ms = js.parse_epoch_millis(
        f"try_variant_get(parsed, {path('timestamp')}, 'string')", iso=True
    )
    return parse(messages, text).selectExpr(
        *messages.columns, f"{event_ms} AS event_ms"
    )


def encode() -> Column:
    """Serialize ``op``, ``before_image``, ``after_image`` and ``event_ms`` as a JSON envelope."""

    def encode_image(side: str) -> str:
        fields = ", ".join(
            f"{side}_image.{column} AS {field}"
            for field, column in IMAGE_FIELDS.items()
        )
        return f"if({side}_image IS NULL, NULL, struct({fields})) AS {side}"

    envelope = F.expr(
        f"struct(op, {encode_image('before')}, {encode_image('after')}, event_ms AS timestamp)"
    )
    return F.to_json(envelope, {"ignoreNullFields": "false"})


def _has_decimal_time(text: str) -> str:
    """Return SQL that checks whether any timestamp is a decimal such as ``5.0``.

    A variant renders ``5.0`` as ``5``, so this needs an expensive type check, run only if the text contains ``.0``.
    """
    timestamp_paths = [
        path("timestamp"),
        *(
            path(side, field)
            for side in SIDES
            for field in IMAGE_FIELDS
            if "Timestamp" in field
        ),
    ]
    is_decimal = " OR ".join(
        f"{js.type_at('parsed', field_path)} LIKE 'DECIMAL%'"
        for field_path in timestamp_paths
    )
    return f"(contains({text}, '.0') AND ({is_decimal})) IS TRUE"


def _typed_image(side: str, text: str) -> str:
    def parse_field(field: str, column: str) -> str:
        raw_value = f"_spelled.{side}.{field}"
        if column.endswith("_ms"):
            return js.parse_epoch_millis(raw_value)
        return js.validate_text(raw_value, "parsed", path(side, field), text)

    fields = ", ".join(
        f"{parse_field(field, column)} AS {column}"
        for field, column in IMAGE_FIELDS.items()
    )
    return f"if(_spelled.{side} IS NULL, NULL, struct({fields}))"


def computed_once(rows: DataFrame, column_exprs: dict[str, str]) -> DataFrame:
    """Add expensive columns through a generator so they are evaluated once.

    With a plain projection, Spark would inline each expression into every filter that references it.
    """
    fields = ", ".join(f"{expr} AS {name}" for name, expr in column_exprs.items())
    return rows.selectExpr("*", f"inline_outer(array(struct({fields})))")
