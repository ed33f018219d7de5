"""Helpers for comparing a job's output with its reference SQL query."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same schema and rows as the query's output, ignoring row order."""
    actual = _normalize_timestamps(result.toArrow())
    expected = _normalize_timestamps(run_sql(sql, data_dir))
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\nis not\n{expected.schema}"
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def _normalize_timestamps(table: pa.Table) -> pa.Table:
    """Cast timestamp columns to timezone-naive UTC."""
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _rows(table: pa.Table) -> Counter:
    def normalize_values(column: pa.ChunkedArray) -> list:
        if pa.types.is_floating(column.type):
            return [value and float(f"{value:.12g}") for value in column.to_pylist()]
        return (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()

    return Counter(zip(*map(normalize_values, table.columns)))
