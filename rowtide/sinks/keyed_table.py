"""A keyed, merge-on-read table stored as Parquet.

Parquet files are immutable, and rewriting a large table every minute is too expensive. Each load therefore appends
only its net changes as a *delta*. Deltas are periodically merged with each other, and are compacted into a new
*snapshot* only once they reach a significant fraction of the table size. The table directory holds versioned parts::

    0000000000-schema.json        schema of the subsequent parts
    0000000001-snapshot/          the full table; bucketed and sorted by key if large
    0000000002-delta-<load id>/   rows upserted or deleted by one load
    0000000019-merged/            all deltas since the snapshot, merged into one
    _retired/<load id>            markers for loads whose deltas have been cleaned up
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from rowtide.functions.times import VALID_EPOCH_MS_RANGE
from rowtide.location import Location
from rowtide.operators.replay import TOMBSTONE_COLUMN
from rowtide.operators.skew import prefilter_by_keys
from rowtide.schemas import ENRICHED_USER_SCHEMA
from rowtide.session import BROADCAST_ROWS
from rowtide.sinks import buckets

_SCHEMA = "-schema.json"
_SNAPSHOT_SUFFIX = "-snapshot"
_DELTA_INFIX = "-delta-"
_MERGED_SUFFIX = "-merged"
_VERSION_DIGITS = 10
# Rewrite the snapshot once the deltas reach this fraction of its size in bytes.
_REWRITE_THRESHOLD = 0.25


class KeyedTable:
    """A directory-backed :class:`~rowtide.sinks.target.Target`. Supports one writer at a time."""

    storable_ms = VALID_EPOCH_MS_RANGE

    def __init__(
        self,
        location: Location,
        key: str | Sequence[str] = "user_id",
        schema: str = ENRICHED_USER_SCHEMA,
        most_deltas: int = 16,
    ):
        self.location = location
        self.key = [key] if isinstance(key, str) else list(key)
        self._initial_schema = schema
        self._most_deltas = most_deltas
        self._schemas: dict[str, StructType] = {}
        self._written: list[Location] = []

    def create_if_missing(self, df: DataFrame | None = None) -> None:
        if self._parts(_SNAPSHOT_SUFFIX):
            return
        schema = StructType.fromDDL(self._initial_schema)
        self._next_part(_SCHEMA).publish_json(schema.jsonValue())
        if df is None:
            self._next_part(_SNAPSHOT_SUFFIX).make_folder()
        else:
            buckets.publish(
                _conform_to_schema(df, schema),
                df.count(),
                self.key,
                self._next_part(_SNAPSHOT_SUFFIX),
            )

    @property
    def schema(self) -> StructType:
        return self._schema_in(self._parts(_SCHEMA)[-1])

    def widen(self, columns: StructType) -> None:
        """Add columns or widen their types. Existing rows are cast on read rather than rewritten."""
        widened = StructType(
            list({field.name: field for field in (*self.schema, *columns)}.values())
        )
        if widened != self.schema:
            self._next_part(_SCHEMA).publish_json(widened.jsonValue())

    def has_load(self, load_id: str) -> bool:
        encoded_id = quote(load_id, safe="")
        return (
            bool(self._parts(_DELTA_INFIX + encoded_id))
            or (self.location / "_retired" / encoded_id).exists()
        )

    def read(self) -> DataFrame:
        """Return the current state of the table. Later commits do not affect the result."""
        snapshot, *deltas = self._read_parts()
        if not deltas:
            return snapshot.drop(TOMBSTONE_COLUMN)
        changed_keys = reduce(
            DataFrame.union, (delta.select(self.key) for delta in deltas)
        )
        unchanged = snapshot.drop(TOMBSTONE_COLUMN).join(
            changed_keys, self.key, "left_anti"
        )
        return unchanged.unionByName(_drop_tombstones(self._newest(deltas)))

    def rows_for(
        self, keys: DataFrame, max_keys: int, without: Sequence[str] = ()
    ) -> DataFrame:
        """Look up rows by key. Keys are broadcast or matched to the buckets to avoid shuffling the snapshot."""
        snapshot, *deltas = self._read_parts()
        if max_keys <= BROADCAST_ROWS.of(self.location.spark):
            snapshot = prefilter_by_keys(snapshot, keys, self.key, max_keys)
        else:
            read_matching = partial(buckets.read_matching, keys=keys.select(self.key))
            snapshot = self._read_part(
                self._current_parts()[0], self._parts(_SCHEMA), read_matching
            )
        parts = [
            snapshot,
            *(prefilter_by_keys(delta, keys, self.key, max_keys) for delta in deltas),
        ]
        return _drop_tombstones(self._newest([part.drop(*without) for part in parts]))

    @contextmanager
    def transaction(self, load_id: str) -> Iterator[_Transaction]:
        """Open a transaction. Compaction runs after the commit, so it cannot block readers or lose the load."""
        delta = self._next_part(_DELTA_INFIX + quote(load_id, safe=""))
        with self.location.draft() as staging_dir:
            yield _Transaction(self, staging_dir, delta)
        if delta.exists():
            self._written.append(delta)
            if len(self._current_parts()) > self._most_deltas:
                self._tidy_up()

    def compact(self) -> None:
        """Compact the deltas into a new snapshot."""
        row_count = reduce(DataFrame.union, self._read_parts()).count()
        with self._replacing_parts(_SNAPSHOT_SUFFIX) as snapshot:
            buckets.publish(self.read(), row_count, self.key, snapshot)

    def _tidy_up(self) -> None:
        snapshot_bytes, *delta_bytes = (
            (self.location / part).size() for part in self._current_parts()
        )
        if sum(delta_bytes) >= _REWRITE_THRESHOLD * snapshot_bytes:
            self.compact()
        else:
            with self._replacing_parts(_MERGED_SUFFIX) as merged:
                merged.publish(self._newest(self._read_parts()[1:]))

    @contextmanager
    def _replacing_parts(self, suffix: str) -> Iterator[Location]:
        """Yield a new part's location. Retain the parts it replaces for active readers; delete this run's older ones."""
        active_parts = self._current_parts()
        new_part = self._next_part(suffix)
        yield new_part
        obsolete_parts = [
            part for part in self._written if part.name not in active_parts
        ]
        self._written = [
            *(part for part in self._written if part.name in active_parts),
            new_part,
        ]
        for part in obsolete_parts:
            if encoded_id := part.name.partition(_DELTA_INFIX)[2]:
                (self.location / "_retired" / encoded_id).make_folder()
            part.discard()

    def _parts(self, suffix: str) -> list[str]:
        return [
            name for name in self.location.names() if name[_VERSION_DIGITS:] == suffix
        ]

    def _next_part(self, suffix: str) -> Location:
        version = (
            max(
                (int(name[:_VERSION_DIGITS]) for name in self.location.names()),
                default=-1,
            )
            + 1
        )
        return self.location / f"{version:0{_VERSION_DIGITS}d}{suffix}"

    def _current_parts(self) -> list[str]:
        """Return the names of the latest snapshot and later deltas. A merged delta supersedes those it contains."""
        names = [
            name for name in self.location.names() if name[_VERSION_DIGITS:] != _SCHEMA
        ]
        if not names:
            raise FileNotFoundError(
                f"no table has been created at {self.location.path}"
            )
        snapshot = max(
            name for name in names if name[_VERSION_DIGITS:] == _SNAPSHOT_SUFFIX
        )
        merged = max(
            (name for name in names if name[_VERSION_DIGITS:] == _MERGED_SUFFIX),
            default="",
        )
        return [
            snapshot,
            *(name for name in names if name > snapshot and name >= merged),
        ]

    def _schema_in(self, name: str) -> StructType:
        if name not in self._schemas:
            self._schemas[name] = StructType.fromJson(
                (self.location / name).read_json()
            )
        return self._schemas[name]

    def _read_parts(self) -> list[DataFrame]:
        """Read the current parts with the latest schema plus the tombstone column."""
        schema_files = self._parts(_SCHEMA)
        return [self._read_part(part, schema_files) for part in self._current_parts()]

    def _read_part(
        self,
        part: str,
        schema_files: list[str],
        read: Callable[[Location, StructType], DataFrame] = Location.read,
    ) -> DataFrame:
        def with_tombstone(schema_file: str) -> StructType:
            return StructType(
                [
                    *self._schema_in(schema_file),
                    StructField(TOMBSTONE_COLUMN, BooleanType()),
                ]
            )

        writer_schema = max(name for name in schema_files if name < part)
        df = read(self.location / part, with_tombstone(writer_schema))
        return (
            df
            if writer_schema == schema_files[-1]
            else _conform_to_schema(df, with_tombstone(schema_files[-1]))
        )

    def _newest(self, parts: list[DataFrame]) -> DataFrame:
        """Return each key's row or tombstone from the latest part that contains the key."""
        if len(parts) == 1:
            return parts[0]
        columns = parts[0].columns
        return (
            reduce(
                DataFrame.union,
                (
                    part.withColumn("_part", F.lit(index))
                    for index, part in enumerate(parts)
                ),
            )
            .groupBy(self.key)
            .agg(
                F.max_by(
                    F.struct(*(column for column in columns if column not in self.key)),
                    "_part",
                ).alias("_row")
            )
            .select(
                *(
                    column if column in self.key else f"_row.{column}"
                    for column in columns
                )
            )
        )


@dataclass(frozen=True)
class _Transaction:
    table: KeyedTable
    draft: Location
    destination: Location

    def rows_for(
        self, keys: DataFrame, max_keys: int, without: Sequence[str] = ()
    ) -> DataFrame:
        return self.table.rows_for(keys, max_keys, without)

    def stage(self, delta: DataFrame) -> None:
        delta.select(*self.table.schema.names, TOMBSTONE_COLUMN).write.parquet(
            self.draft.path
        )

    def commit(self) -> None:
        self.draft.move_to(self.destination)


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where(f"{TOMBSTONE_COLUMN} IS NOT TRUE").drop(TOMBSTONE_COLUMN)


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``, filling missing columns with null."""
    values = {
        name: F.col(name) if name in df.columns else F.lit(None)
        for name in schema.names
    }
    return df.select(
        *(values[field.name].cast(field.dataType).alias(field.name) for field in schema)
    )
