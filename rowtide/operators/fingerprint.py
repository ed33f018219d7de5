"""Content hashing to identify input that has no id of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame


def fingerprint(df: DataFrame) -> str:
    """Return a short content hash of ``df``, ignoring row order and duplicates."""
    null_flags = ", ".join(f"`{column}` IS NULL" for column in df.columns)
    row_hashes = df.selectExpr(f"xxhash64(*, {null_flags}) AS row_hash").distinct()
    return row_hashes.selectExpr("hex(coalesce(bit_xor(row_hash), 0))").first()[0]
