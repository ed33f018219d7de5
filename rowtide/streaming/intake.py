"""Raw ingestion jobs that load exported files into a typed table and archive the topic."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.caching import cached
from rowtide.functions.rules import IS_KNOWN_OP
from rowtide.functions.times import DAY_US, HOUR_US, utc_date
from rowtide.location import Location
from rowtide.operators import envelopes
from rowtide.schemas import CHANGE_LINES_SCHEMA, CHANGE_TOPIC_SCHEMA, IMAGE_TYPE
from rowtide.sinks.tables import AppendOnlyTable
from rowtide.sources.change_files import numbered_lines
from rowtide.streaming.job import Step, StreamingJob

_FILE_CHANGES_SCHEMA = f"""
    file_name string, line_no bigint, op string, before_image {IMAGE_TYPE}, after_image {IMAGE_TYPE}, event_ms bigint
"""
_MANIFEST_SCHEMA = """
    file_name string, lines bigint, malformed bigint, creates bigint, updates bigint, deletes bigint, other_ops bigint,
    first_event_ms bigint, last_event_ms bigint
"""
_ARCHIVE_TIME_US_EXPR = "nvl(unix_micros(appended_at), 0)"


class FileIngest(StreamingJob):
    """Decodes the ``change_files.watch_files`` stream into three tables under ``output_dir``.

    ``changes`` holds well-formed lines with their file name and line number, ``quarantine`` holds malformed lines,
    and ``manifest`` holds one row per file. The checkpoint tracks which files have been ingested.
    """

    def __init__(self, output_dir: Location, checkpoint: Location):
        super().__init__(checkpoint)
        self.changes = AppendOnlyTable(output_dir / "changes", _FILE_CHANGES_SCHEMA)
        self.quarantine = AppendOnlyTable(
            output_dir / "quarantine", CHANGE_LINES_SCHEMA
        )
        self.manifest = AppendOnlyTable(output_dir / "manifest", _MANIFEST_SCHEMA)

    def process(self, batch_df: DataFrame, step: Step) -> None:
        lineage_cols = ("file_name", "line_no")
        change_cols = ("op", "before_image", "after_image", "event_ms")
        decoded = envelopes.decode(batch_df, "line_text").select(
            *batch_df.columns, *change_cols, "well_formed"
        )
        with numbered_lines(
            decoded.withColumn("line_text", F.expr("if(well_formed, NULL, line_text)"))
        ) as lines:
            self.changes.append(
                step.load_id,
                lines.where("well_formed").select(*lineage_cols, *change_cols),
            )
            malformed = lines.where("NOT well_formed").select(
                *lineage_cols, "line_text"
            )
            self.quarantine.append(step.load_id, malformed.hint("rebalance"))
            self.manifest.append(step.load_id, _build_manifest(lines))


class TopicArchive(StreamingJob):
    """Archives raw topic records, partitioned by UTC date and hour, to keep them beyond the broker's retention period.

    A duplicate falls in the same hour as its original, so each micro-batch is deduplicated against only the partitions
    it touches. This drops duplicates however late they arrive, needs no state, and completes a partially written batch.
    A backlog is processed ``hours_per_chunk`` partitions at a time. Records without a timestamp go to the first hour
    of 1970.
    """

    _SCHEMA = f"{CHANGE_TOPIC_SCHEMA}, date date, hour int"

    def __init__(
        self, archive: Location, checkpoint: Location, hours_per_chunk: int = 1000
    ):
        if hours_per_chunk < 1:
            raise ValueError("at least one hour must be archived at a time")
        super().__init__(checkpoint)
        self.archive = archive.make_folder()
        self._hours_at_once = hours_per_chunk

    def prepare(self, stream: DataFrame) -> DataFrame:
        hour = F.expr(f"int(pmod({_ARCHIVE_TIME_US_EXPR}, {DAY_US}) div {HOUR_US})")
        with_date_hour = stream.withColumns(
            {
                "date": utc_date(f"timestamp_micros({_ARCHIVE_TIME_US_EXPR})"),
                "hour": hour,
            }
        )
        return with_date_hour.select(*StructType.fromDDL(self._SCHEMA).names)

    def process(self, batch_df: DataFrame, step: Step) -> None:
        with cached(batch_df.distinct()) as records:
            for hours in self._touched_hours(records):
                in_range = records.where(
                    f"{_ARCHIVE_TIME_US_EXPR} BETWEEN {hours[0].first_us} AND {hours[-1].last_us}"
                )
                new_records = self._not_yet_archived(in_range, hours)
                with self.archive.draft() as staging:
                    new_records.hint("rebalance", "date", "hour").write.partitionBy(
                        "date", "hour"
                    ).parquet(staging.path)
                    for hour in hours:
                        if (staged_partition := staging / hour.folder).exists():
                            staged_partition.move_to(
                                self.archive / hour.folder / f"load={step.load_id}"
                            )

    def _touched_hours(self, records: DataFrame) -> Iterator[list[Row]]:
        """Yield chunks of hourly partitions in time order, each with its ``folder`` and min and max record times."""
        hours = records.groupBy(
            F.expr("concat('date=', date, '/hour=', hour) AS folder")
        ).agg(
            F.expr(f"min({_ARCHIVE_TIME_US_EXPR}) AS first_us"),
            F.expr(f"max({_ARCHIVE_TIME_US_EXPR}) AS last_us"),
        )
        remaining = hours
        while chunk := remaining.orderBy("first_us").take(self._hours_at_once):
            yield chunk
            if len(chunk) < self._hours_at_once:
                return
            remaining = hours.where(F.col("first_us") > chunk[-1].last_us)

    def _not_yet_archived(self, records: DataFrame, hours: list[Row]) -> DataFrame:
        if not (
            existing_hours := [
                hour for hour in hours if (self.archive / hour.folder).exists()
            ]
        ):
            return records
        paths = [(self.archive / hour.folder).path for hour in existing_hours]
        archived = records.sparkSession.read.schema(CHANGE_TOPIC_SCHEMA).parquet(
            *paths, recursiveFileLookup=True
        )
        overlap = archived.where(
            f"appended_at IS NULL OR appended_at >= timestamp_micros({existing_hours[0].first_us})"
        )
        return records.join(overlap, ["partition_id", "log_offset"], "left_anti")

    def read(self) -> DataFrame:
        return self.archive.read(StructType.fromDDL(self._SCHEMA))


def _build_manifest(decoded: DataFrame) -> DataFrame:
    event_ms = "if(well_formed AND event_ms <> 0, event_ms, NULL)"
    return decoded.groupBy("file_name").agg(
        F.expr("count(*) AS lines"),
        F.expr("count_if(NOT well_formed) AS malformed"),
        F.expr("count_if(well_formed AND op = 'c') AS creates"),
        F.expr("count_if(well_formed AND op = 'u') AS updates"),
        F.expr("count_if(well_formed AND op = 'd') AS deletes"),
        F.expr(f"count_if(well_formed AND NOT {IS_KNOWN_OP}) AS other_ops"),
        F.expr(f"min({event_ms}) AS first_event_ms"),
        F.expr(f"max({event_ms}) AS last_event_ms"),
    )
