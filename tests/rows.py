"""Helpers for building test rows and tables. All users and messages in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowtide import schemas
from rowtide.location import Location, create_scratch_location
from rowtide.plans import JOBS
from rowtide.sinks.tables import VersionedTable

START = datetime(2025, 5, 12, 18, tzinfo=UTC)
START_MS = int(START.timestamp()) * 1000


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def ms(seconds: float) -> int:
    return START_MS + round(seconds * 1000)


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    if table.num_rows < 1000:
        return spark.createDataFrame(table, struct)
    # Write larger inputs to Parquet, because rows embedded in the query plan slow down every planning step.
    scratch_location = create_scratch_location(spark)
    pq.write_table(table, f"{scratch_location.local_path}/rows.parquet")
    return scratch_location.read(struct)


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps in UTC."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    tuples = zip(*(column.to_pylist() for column in table.columns))
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def make_user(user_id: str, name: str) -> tuple:
    return user_id, name, f"ENRICHED-{user_id}", timestamp_at(-200), timestamp_at(-100)


def make_change(
    seq: int,
    op: str | None,
    user_id: str | None,
    name: str | None = "name",
    **overrides,
) -> tuple:
    """Build a decoded change row. Event and arrival times default to ``seq`` seconds after ``START``."""
    arrival_seconds = overrides.get("arrived", seq)
    event_ms = ms(overrides.get("happened", seq))
    image = {
        "user_id": user_id,
        "name": name,
        "created_ms": event_ms,
        "modified_ms": event_ms,
    }
    before, after = (image, None) if op == "d" else (None, image)
    before = overrides.get("before", before)
    after = overrides.get("after", after)
    return (
        seq,
        overrides.get("batch", int(arrival_seconds // 60)),
        user_id,
        op,
        before,
        after,
        event_ms,
        timestamp_at(arrival_seconds),
    )


def envelope(op: str, user_id: str, name: str, seconds: float, **extra_fields) -> str:
    image_key = "before" if op == "d" else "after"
    return json.dumps(
        {
            "op": op,
            image_key: {"userId": user_id, "name": name, **extra_fields},
            "timestamp": ms(seconds),
        }
    )


def make_record(
    offset: int, value: str | None, partition: int = 0, arrived: float | None = None
) -> tuple:
    return (
        offset,
        partition,
        "users",
        None,
        value,
        timestamp_at(offset if arrived is None else arrived),
    )


class Feed:
    """An append-only Parquet test table that can be read as a batch or a stream."""

    def __init__(self, location: Location, schema: str = schemas.USER_CHANGES_SCHEMA):
        self._location = location.make_folder()
        self._schema = schema

    def add(self, *rows: Sequence) -> DataFrame:
        """Append rows and return a streaming DataFrame over the table."""
        spark = self._location.spark
        frame(spark, self._schema, rows).coalesce(1).write.mode("append").parquet(
            self._location.path
        )
        return self.stream()

    def read(self) -> DataFrame:
        return self._location.read(self._schema)

    def stream(self) -> DataFrame:
        return self._location.spark.readStream.schema(self._schema).parquet(
            self._location.path
        )


class JobHarness:
    """Populates input tables and runs jobs on them, with ``out`` as the shared output directory."""

    def __init__(self, folder: Location):
        self._folder = folder
        self._data = [folder / "data-0"]
        self.out = folder / "out"

    def add(self, **tables: Iterable[Sequence]) -> None:
        for name, rows in tables.items():
            Feed(self._data[0] / f"{name}.parquet", schemas.TABLE_SCHEMAS[name]).add(
                *rows
            )

    def replace(self, **tables: Iterable[Sequence]) -> None:
        self._data.insert(0, self._folder / f"data-{len(self._data)}")
        self.add(**tables)

    def run(self, job: str, *upstream_outputs: Location) -> DataFrame:
        options = (
            {"out_dir": self.out.path} if "out_dir" in JOBS[job].__annotations__ else {}
        )
        return JOBS[job](
            self.out.spark,
            ",".join(source.path for source in (*upstream_outputs, *self._data)),
            **options,
        )

    def written(self, table: str) -> DataFrame:
        return VersionedTable(self.out / table).read()
