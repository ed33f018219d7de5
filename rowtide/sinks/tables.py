"""Append-only and versioned Parquet tables with atomic, immutable writes.

Neither table overwrites files, so a job can be rerun or interrupted at any point. Each supports one writer at a
time.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowtide.location import Location

_METADATA_FILE = "_note.json"


class AppendOnlyTable:
    """An append-only table with one directory per load. Any Parquet reader sees it as partitioned by ``load``.

    A missing table is created immediately if ``schema`` is given, and otherwise on the first load.
    """

    def __init__(
        self,
        location: Location,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.location = location
        self._partition_by = partition_by
        self._schema_file = location / "_schema.json"
        if schema:
            self.create_if_missing(StructType.fromDDL(schema))

    def create_if_missing(self, schema: StructType) -> None:
        if not self._schema_file.exists():
            self._schema_file.publish_json(schema.jsonValue())

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._schema_file.read_json())

    def loads(self) -> list[str]:
        return [unquote(name.removeprefix("load=")) for name in self.location.names()]

    def has_load(self, load_id: str) -> bool:
        return self._folder(load_id).exists()

    def append(self, load_id: str, rows: DataFrame) -> None:
        """Append a load, unless one with this ID already exists."""
        self.create_if_missing(rows.schema)
        if not self.has_load(load_id):
            self._folder(load_id).publish(rows, self._partition_by)

    def read(self, load_id: str | None = None) -> DataFrame:
        """Read all loads, or only ``load_id`` if given."""
        return (self.location if load_id is None else self._folder(load_id)).read(
            self.schema
        )

    def read_except(self, load_ids: Collection[str]) -> DataFrame:
        """Read all loads except those in ``load_ids``."""
        df = self.location.read(StructType([*self.schema]).add("load", "string"))
        return df.where(~df["load"].isin(list(load_ids))).drop("load")

    def _folder(self, load_id: str) -> Location:
        return self.location / f"load={quote(load_id, safe='')}"


class VersionedTable:
    """A table that is replaced atomically. The directory with the highest ``version`` holds the current data."""

    def __init__(self, location: Location, partition_by: Sequence[str] = ()):
        self.location = location
        self._partition_by = partition_by
        self._written: list[Location] = []

    def versions(self) -> list[int]:
        return sorted(
            int(name.removeprefix("version=")) for name in self.location.names()
        )

    def replace(self, rows: DataFrame, metadata: Any = None) -> DataFrame:
        """Commit ``rows`` and optional small JSON ``metadata`` as a new version, and return the stored rows.

        The previous version is retained for active readers. Older versions are deleted if this run wrote them.
        """
        version_dir = self._folder(max(self.versions(), default=-1) + 1)
        with self.location.draft() as staging_dir:
            rows.write.partitionBy(*self._partition_by).parquet(staging_dir.path)
            if metadata is not None:
                (staging_dir / _METADATA_FILE).publish_json(metadata)
            staging_dir.move_to(version_dir)
        self._written.append(version_dir)
        if len(self._written) > 2:
            self._written.pop(0).discard()
        return version_dir.read(rows.schema)

    def read(self) -> DataFrame:
        if not (versions := self.versions()):
            raise FileNotFoundError(
                f"no table has been written to {self.location.path}"
            )
        return self.location.spark.read.parquet(self._folder(versions[-1]).path)

    def last_note(self, default: Any = None) -> Any:
        metadata_files = (
            self._folder(version) / _METADATA_FILE
            for version in reversed(self.versions())
        )
        return next(
            (file.read_json() for file in metadata_files if file.exists()), default
        )

    def _folder(self, version: int) -> Location:
        return self.location / f"version={version}"
