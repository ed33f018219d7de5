"""Paths on the cluster's shared file system.

Writes are committed by renaming, so readers never see partial output. Like Structured Streaming checkpoints,
this requires a file system with atomic renames.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Location:
    """A file or directory accessible to every executor."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._is_own = False

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    @property
    def full_path(self) -> str:
        """The fully qualified path, independent of the working directory and default file system."""
        return self._fs.makeQualified(self._path).toString()

    @property
    def local_path(self) -> str:
        """The path without a URI scheme, for tools that only support the local file system."""
        uri = self._fs.makeQualified(self._path).toUri()
        if uri.getScheme() != "file":
            raise ValueError(f"{self.path} is not on the local file system")
        return uri.getPath()

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    @property
    def depth(self) -> int:
        """The number of path components below the file system root."""
        return self._fs.makeQualified(self._path).depth()

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> Location:
        self._fs.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, destination: Location) -> None:
        """Atomically rename this path, failing if ``destination`` already exists."""
        if destination.exists():
            raise FileExistsError(destination.path)
        destination.parent.make_folder()
        if not self._fs.rename(self._path, destination._path):
            raise OSError(f"could not rename {self.path} to {destination.path}")
        destination._is_own, self._is_own = self._is_own, False

    def discard(self) -> None:
        """Delete this path only if this instance staged or published it."""
        if self._is_own:
            self._is_own = False
            self._fs.delete(self._path, True)

    @contextmanager
    def draft(self) -> Iterator[Location]:
        """Yield a hidden staging path in this directory, and delete it on exit unless it has been moved."""
        staging = self / f"_draft-{uuid.uuid4().hex}"
        staging._is_own = True
        try:
            yield staging
        finally:
            staging.discard()

    def publish(
        self, df: DataFrame, partition_by: Sequence[str] = (), **options: Any
    ) -> None:
        """Atomically write ``df`` to this path as a Parquet directory."""
        with self.parent.draft() as staging:
            df.write.options(**options).partitionBy(*partition_by).parquet(staging.path)
            staging.move_to(self)

    def read(self, schema: StructType | str) -> DataFrame:
        """Read Parquet data. A ``StructType`` schema also sets the column order, including partition columns."""
        df = self.spark.read.schema(schema).parquet(self.path)
        return df.select(*schema.names) if isinstance(schema, StructType) else df

    def publish_json(self, value: Any) -> None:
        """Atomically write a small JSON file to this path without running a Spark job."""
        with self.parent.draft() as staging:
            stream = self._fs.create(staging._path, False)
            try:
                stream.write(bytearray(json.dumps(value).encode()))
            finally:
                stream.close()
            staging.move_to(self)

    def read_json(self) -> Any:
        if not self.exists():
            raise FileNotFoundError(self.path)
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


def create_scratch_location(spark: SparkSession) -> Location:
    """A new folder that lasts as long as the application: under ``spark.checkpoint.dir``, or else in the warehouse."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    root = root or spark.conf.get("spark.sql.warehouse.dir")
    scratch_dir = (Location(spark, root) / f"rowtide-{uuid.uuid4().hex}").make_folder()
    scratch_dir._fs.deleteOnExit(scratch_dir._path)
    return scratch_dir


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
