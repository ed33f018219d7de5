"""SQL expression builders for strictly typed JSON access using Spark's variant type.

``from_json`` coerces any value to a string and ignores unknown fields, so it cannot tell a valid envelope from
a malformed one. A variant is parsed once and keeps every field with its JSON type. Paths are SQL expressions.
"""

from __future__ import annotations

_INTEGER_PATTERN = r"r'^-?[0-9]+\z'"
_ISO_INSTANT_PATTERN = (
    r"r'^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z'"
)

# JSON path of the document in the result of parse_wrapped_json.
ROOT = "$[0]"


def parse_wrapped_json(text: str) -> str:
    """Parse ``[text, byte length]``. Spark's parser stops after one value, so wrapping exposes trailing content."""
    return f"try_parse_json(concat('[', {text}, ',', octet_length({text}), ']'))"


def is_single_json_value(parsed: str, text: str) -> str:
    """Check that :func:`parse_wrapped_json` found exactly one JSON value in ``text``, with no trailing content."""
    length_matches = (
        f"try_variant_get({parsed}, '$[1]', 'bigint') <=> octet_length({text})"
    )
    return f"({length_matches} AND try_variant_get({parsed}, '$[2]') IS NULL)"


def type_at(parsed: str, path: str) -> str:
    """Return the type at ``path``, such as ``STRING`` or ``BIGINT``: ``VOID`` for JSON null, and null if missing."""
    return f"schema_of_variant(try_variant_get({parsed}, {path}))"


def is_null_at(parsed: str, path: str) -> str:
    """Check whether the value at ``path`` is missing or JSON null."""
    return f"coalesce({type_at(parsed, path)}, 'VOID') = 'VOID'"


def fields_at(parsed: str, path: str) -> str:
    """Return the object at ``path`` as a map from field names to variants, or null if it is not an object."""
    return f"try_variant_get({parsed}, {path}, 'map<string, variant>')"


def validate_text(value_str: str, parsed: str, path: str, text: str) -> str:
    """Return ``value_str`` if the value at ``path`` is a string or an integer, otherwise null.

    A variant loses precision on very large numbers, so those are re-read from ``text``.
    """
    return f"""CASE WHEN {value_str} IS NULL OR {type_at(parsed, path)} IN ('STRING', 'BIGINT') THEN {value_str}
                    ELSE regexp_substr(get_json_object(concat('[', {text}, ']'), {path}), {_INTEGER_PATTERN}) END"""


def parse_epoch_millis(value_str: str, iso: bool = False) -> str:
    """Parse integer epoch milliseconds and, with ``iso``, ISO-8601 instants truncated to milliseconds; else null."""
    integer_case = f"WHEN {value_str} RLIKE {_INTEGER_PATTERN} THEN try_cast({value_str} AS bigint)"
    iso_case = f"WHEN {value_str} RLIKE {_ISO_INSTANT_PATTERN} THEN unix_millis(try_cast({value_str} AS timestamp_ltz))"
    return f"CASE {integer_case} {iso_case if iso else ''} END"
