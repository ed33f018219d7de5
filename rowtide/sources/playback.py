"""Replay stored data as a stream, to backfill or test with the same jobs that process the live feed."""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.location import Location
from rowtide.session import DELIVERY_ROWS_PER_CORE
from rowtide.sources.change_files import watch_files, write_files

_MAX_DELIVERIES = 1_000
_SAMPLE_SIZE = 20_000
_MIN_ROWS_PER_FILE = 4_000
_FILE_LIST_PATH = "_taken/files"


class Playback:
    """Splits a table into batches (deliveries) and moves them into a watched directory one at a time.

    Rows are range-partitioned by the integer SQL expression ``order_by``, so equal values share a delivery. There
    are at least two deliveries, and more for large tables, so that each batch fits the cluster. When reopened on the
    same ``root``, a playback resumes where it stopped and then delivers any rows added to the table since.
    """

    def __init__(self, rows: DataFrame, order_by: str, root: Location):
        self._schema = rows.schema
        self._folder = root
        self._waiting = root / "waiting"
        self._landed = (root / "landed").make_folder()
        if loads := self._waiting.names():
            rows = self._not_yet_taken(rows)
        if size := rows.count():
            cores = root.spark.sparkContext.defaultParallelism
            count = min(
                max(2, math.ceil(size / cores / DELIVERY_ROWS_PER_CORE.of(root.spark))),
                _MAX_DELIVERIES,
            )
            load_dir = self._waiting / f"{len(loads):06d}"
            self._store(
                _assign_deliveries(rows, order_by, size, count),
                load_dir,
                rows_per_core=math.ceil(size / count / cores),
            )

    def stream(self) -> DataFrame:
        reader = self._landed.spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._landed.path)

    def deliveries(self) -> Iterator[int]:
        """Release one delivery per iteration and yield the number remaining. Always yields at least once."""
        pending = [
            (load, name)
            for load in self._waiting.names()
            for name in sorted(
                (self._waiting / load).names(),
                key=lambda name: int(name.removeprefix("delivery=")),
            )
        ]
        for num_delivered, (load, name) in enumerate(pending, start=1):
            (self._waiting / load / name).move_to(self._landed / load / name)
            yield len(pending) - num_delivered
        if not pending:
            yield 0

    def _not_yet_taken(self, rows: DataFrame) -> DataFrame:
        reader = self._folder.spark.read.schema(self._schema)
        return rows.subtract(
            reader.parquet(self._folder.path, recursiveFileLookup=True)
        )

    def _store(self, rows: DataFrame, load_dir: Location, rows_per_core: int) -> None:
        # Cap the rows per file so all cores can read a delivery in parallel, even if the source had few files.
        load_dir.publish(
            rows, ["delivery"], maxRecordsPerFile=max(rows_per_core, _MIN_ROWS_PER_FILE)
        )


class FilePlayback(Playback):
    """Replays a table of lines as the original files.

    Files are delivered whole, in no particular order. A file is redelivered if its lines have changed.
    """

    def __init__(self, lines: DataFrame, root: Location):
        super().__init__(lines, "hash(file_name)", root)

    def stream(self) -> DataFrame:
        return watch_files(self._landed)

    def _not_yet_taken(self, rows: DataFrame) -> DataFrame:
        paths = [
            (self._waiting / load / _FILE_LIST_PATH).path
            for load in self._waiting.names()
        ]
        return rows.join(
            _compute_file_fingerprints(rows).subtract(
                rows.sparkSession.read.parquet(*paths)
            ),
            "file_name",
            "left_semi",
        )

    def _store(self, rows: DataFrame, load_dir: Location, rows_per_core: int) -> None:
        with self._waiting.draft() as staging_dir:
            write_files(rows, staging_dir, ["delivery"])
            (staging_dir / _FILE_LIST_PATH).publish(_compute_file_fingerprints(rows))
            staging_dir.move_to(load_dir)


def _compute_file_fingerprints(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_name").agg(
        F.expr("bit_xor(xxhash64(line_no, line_text)) AS fingerprint")
    )


def _assign_deliveries(
    rows: DataFrame, order_by: str, size: int, count: int
) -> DataFrame:
    """Assign the ``size`` rows to ``count`` roughly equal deliveries, using sampled quantiles as range bounds."""
    sample = rows.selectExpr(f"{order_by} AS place").sample(
        min(1.0, _SAMPLE_SIZE / max(size, 1)), seed=0
    )
    bounds = sample.select(
        F.approx_percentile("place", [i / count for i in range(1, count)])
    ).first()[0] or [0]
    branches = " ".join(
        f"WHEN {order_by} <= {bound} THEN {index}" for index, bound in enumerate(bounds)
    )
    return rows.withColumn(
        "delivery", F.expr(f"CASE {branches} ELSE {len(bounds)} END")
    )
