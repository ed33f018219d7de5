"""Detect renamed fields by comparing envelope schemas with the expected fields.

A new field is a rename candidate only if it has never co-occurred with the expected field or a stronger candidate.
An alternative spelling of the expected name is then accepted as a rename. Any other field must have a compatible type
and be the only candidate where the expected field is missing. One record is enough if its name resembles the expected
name, or if it replaces the user ID and usually matches the record key; otherwise ``MIN_RECORDS`` are required.

Results depend only on the schemas seen so far, so they are independent of batch boundaries.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions import json_values as js
from rowtide.operators import envelopes

MIN_RECORDS = 20


class _ExpectedField(NamedTuple):
    """Rename detection rule for an expected field.

    ``holds`` lists the accepted value types, ``missing`` lists the envelope parts to search for a replacement, and
    ``alike`` is a regex that matches similar names.
    """

    agreed: str
    at: str
    holds: list[str]
    missing: list[str]
    is_required: bool
    alike: str


_TEXT_KINDS = ["text", "time", "whole", "decimal", "boolean"]
_TIME_KINDS = ["time", "whole"]
_EXPECTED_FIELDS = (
    _ExpectedField(
        "op", "envelope", ["text"], ["envelope"], True, r"^(op|operation)\b"
    ),
    _ExpectedField(
        "before", "envelope", ["nested"], ["envelope"], False, r"\b(before|old)\b"
    ),
    _ExpectedField(
        "after", "envelope", ["nested"], ["envelope"], False, r"\b(after|new)\b"
    ),
    _ExpectedField(
        "timestamp", "envelope", _TIME_KINDS, ["envelope"], False, r"\b(timestamp|ts)\b"
    ),
    _ExpectedField(
        "userId",
        "image",
        _TEXT_KINDS,
        ["before", "after"],
        True,
        r"\buser (id|key)$|^u?id$",
    ),
    _ExpectedField(
        "name", "image", _TEXT_KINDS, ["after"], True, r"^(display|full|user) name$"
    ),
    _ExpectedField(
        "createdTimestamp",
        "image",
        _TIME_KINDS,
        ["after"],
        False,
        r"^created (at|ms|time|ts)",
    ),
    _ExpectedField(
        "lastModifiedTimestamp",
        "image",
        _TIME_KINDS,
        ["after"],
        False,
        r"^(last )?(modified|updated) (at|ms|time|ts)",
    ),
)
_VALUE_KIND_SQL = f"""CASE regexp_extract(schema_of_variant(value), '^[A-Z]+', 0)
                 WHEN 'VOID' THEN NULL
                 WHEN 'STRING' THEN if({js.parse_epoch_millis("string(value)", iso=True)} IS NULL, 'text', 'time')
                 WHEN 'BIGINT' THEN 'whole'
                 WHEN 'BOOLEAN' THEN 'boolean'
                 WHEN 'DECIMAL' THEN 'decimal'
                 WHEN 'DOUBLE' THEN 'decimal'
                 ELSE 'nested' END"""
_NAME_WORDS_SQL = (
    r"lower(regexp_replace(name, r'(?<=[a-z0-9])(?=[A-Z])|[^\p{L}\p{N}]+', ' '))"
)
_NAME_SIMILARITY_SQL = f"""CASE WHEN replace({_NAME_WORDS_SQL}, ' ') = lower(agreed) THEN 2
                     WHEN NOT array_contains(missing, part) OR size(array_except(kinds, holds)) > 0 THEN NULL
                     WHEN size(kinds) = 0 THEN NULL
                     WHEN {_NAME_WORDS_SQL} RLIKE alike OR agreed = 'userId' AND holds_key THEN 1
                     WHEN is_required THEN 0 END"""


def find_new_fields(versions: DataFrame) -> DataFrame:
    """Return one row per unexpected field in ``versions``, keyed by ``place`` (envelope or image) and ``name``.

    Each row has the field's record count (``records``) and value types (``kinds``). For a rename candidate,
    ``agreed`` is the expected field name and ``is_settled`` indicates whether the rename is confirmed.
    """
    occurrences = _find_field_occurrences(versions)
    field_stats = occurrences.groupBy("place", "name").agg(
        F.expr("sum(records) AS records"),
        F.expr("collect_set(kind) AS kinds"),
        F.expr("sum(if(is_key, records, -records)) > 0 AS holds_key"),
        F.expr("array_distinct(flatten(collect_set(beside))) AS beside"),
    )
    rules = [
        F.struct(*(F.lit(value).alias(key) for key, value in rule._asdict().items()))
        for rule in _EXPECTED_FIELDS
    ]
    field_key = ["place", "name"]
    rename_key = ["place", "name", "agreed"]
    location_key = ["shape", "part", "agreed"]
    candidates = (
        occurrences.drop("beside")
        .join(field_stats.drop("records"), field_key)
        .select("*", F.inline(F.array(*rules)))
        .where("at = place AND NOT array_contains(beside, agreed)")
        .withColumn("likeness", F.expr(_NAME_SIMILARITY_SQL))
        .withColumn(
            "fits_best",
            F.col("likeness") == F.max("likeness").over(Window.partitionBy(field_key)),
        )
        .where("fits_best")
        .transform(_filter_top_ranked, "likeness", rename_key, location_key)
    )
    best_matches = (
        candidates.withColumn(
            "is_alone", F.count("*").over(Window.partitionBy(location_key)) == 1
        )
        .withColumn(
            "evidence",
            F.sum(F.expr("if(is_alone, records, 0)")).over(
                Window.partitionBy(rename_key)
            ),
        )
        .withColumn(
            "is_settled",
            F.expr(f"likeness = 2 OR evidence >= if(likeness = 1, 1, {MIN_RECORDS})"),
        )
        .transform(_filter_top_ranked, "is_settled", rename_key, location_key)
        .groupBy(field_key)
        .agg(F.expr("max(struct(evidence, agreed, is_settled)) AS best"))
        .select(*field_key, "best.agreed", "best.is_settled")
    )
    return field_stats.drop("beside", "holds_key").join(best_matches, field_key, "left")


def _filter_top_ranked(
    candidates: DataFrame, rank: str, rename_key: list[str], where: list[str]
) -> DataFrame:
    """Keep candidates whose ``rename_key`` has the highest ``rank`` in every ``where`` partition it appears in."""
    ranked = candidates.withColumn(
        "is_first", F.col(rank) == F.max(rank).over(Window.partitionBy(where))
    )
    return ranked.withColumn(
        "is_first", F.bool_and("is_first").over(Window.partitionBy(rename_key))
    ).where("is_first")


def _find_field_occurrences(versions: DataFrame) -> DataFrame:
    """Return one row per schema, ``part`` and new field, with the co-occurring expected fields in ``beside``."""
    parts_sql = ", ".join(
        f"struct('{part}' AS part, {envelopes.fields_of(part)} AS fields, array{known_fields} AS known)"
        for part, known_fields in envelopes.KNOWN_FIELDS.items()
    )
    return (
        envelopes.parse(versions.select("shape", "records", "example.*"))
        .selectExpr(
            "xxhash64(shape) AS shape",
            "records",
            "msg_key",
            f"inline(array({parts_sql}))",
        )
        .selectExpr(
            "*",
            "array_intersect(known, map_keys(fields)) AS beside",
            "explode(fields) AS (name, value)",
        )
        .where("NOT array_contains(known, name)")
        .withColumns(
            {
                "place": F.expr("if(part = 'envelope', part, 'image')"),
                "kind": F.expr(_VALUE_KIND_SQL),
            }
        )
        .selectExpr(
            "shape",
            "part",
            "place",
            "name",
            "kind",
            "beside",
            "records",
            "string(value) = msg_key AS is_key",
        )
    )
