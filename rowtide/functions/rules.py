"""Validation rules and change outcomes for the user table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The target's column length limits, in code points.
MAX_USER_ID_LENGTH = 64
MAX_NAME_LENGTH = 255

# The default enrichment is this prefix followed by the user's id.
ENRICHMENT_PREFIX = "ENRICHED-"

VIOLATIONS = ("long_user_id", "null_name", "long_name", "null_enriched_data")
IS_KNOWN_OP = "(op IN ('c', 'u', 'd')) IS TRUE"


def default_enrichment() -> Column:
    return F.concat(F.lit(ENRICHMENT_PREFIX), "user_id")


def first_violation() -> Column:
    """Return the first constraint that a row violates, or null if the row is valid."""
    return F.expr(f"""CASE WHEN user_id IS NULL THEN 'null_key'
                 WHEN length(user_id) > {MAX_USER_ID_LENGTH} THEN 'long_user_id'
                 WHEN name IS NULL THEN 'null_name'
                 WHEN length(name) > {MAX_NAME_LENGTH} THEN 'long_name'
                 WHEN enriched_data IS NULL THEN 'null_enriched_data' END""")


def rejection_reason(is_key_missing: str) -> Column:
    """Return why a change is rejected, or null if accepted, given its ``violation`` and whether its user is ``present``.

    An invalid update to a nonexistent user is a no-op, so it is not an error.
    """
    return F.expr(f"""CASE WHEN NOT {IS_KNOWN_OP} THEN 'bad_op'
                 WHEN {is_key_missing} THEN 'null_key'
                 WHEN op = 'c' AND present THEN 'duplicate_create'
                 WHEN op = 'c' OR (op = 'u' AND present) THEN violation END""")


def change_outcome() -> Column:
    """Return the outcome of a change, given the ``reason`` from :func:`rejection_reason`. Updates are not upserts."""
    return F.expr("""CASE WHEN reason IS NOT NULL THEN 'rejected'
                WHEN op = 'c' THEN 'inserted'
                WHEN NOT present THEN 'ignored'
                WHEN op = 'u' THEN 'updated'
                ELSE 'deleted' END""")
