"""Read JSON Lines exports in parallel while preserving line order.

An export is either a text file, named by its path relative to the source directory, or a ``file_name=<name>``
directory of numbered part files at any depth.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.caching import cached
from rowtide.location import Location
from rowtide.operators.fingerprint import fingerprint
from rowtide.operators.skew import broadcast_if_small

# The file stream source ignores files much older than its newest file, but exports may arrive in any order.
_MAX_FILE_AGE = "36500d"


def scan_files(directory: Location) -> DataFrame:
    """Read the raw lines of all exports in a directory, as input for :func:`numbered_lines`."""
    return _with_file_metadata(
        directory.spark.read.option("recursiveFileLookup", True).text(directory.path),
        directory,
    )


def watch_files(directory: Location, files_per_batch: int | None = None) -> DataFrame:
    """Stream the raw lines of exports as they arrive in a directory. Pass each micro-batch to :func:`numbered_lines`.

    Leave ``files_per_batch`` unset for multi-part exports, whose parts must be numbered together.
    """
    reader = directory.spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_metadata(reader.text(directory.make_folder().path), directory)


@contextmanager
def numbered_lines(raw_df: DataFrame) -> Iterator[DataFrame]:
    """Cache raw lines and add ``file_name`` and ``line_no``. Only projections may have been applied since the scan.

    Spark's text source has no row index. However, each task reads its file block in order, so a monotonically
    increasing ID numbers the lines within a block, and per-block counts give each block's starting offset. The lines
    themselves are not shuffled.
    """
    with cached(raw_df.withColumn("row_id", F.monotonically_increasing_id())) as lines:
        file_window = Window.partitionBy("file_name").orderBy(
            F.length("path"), "path", "block"
        )
        preceding_blocks = file_window.rowsBetween(Window.unboundedPreceding, -1)
        blocks = (
            lines.groupBy("path", "block")
            .agg(F.count("*").alias("lines"), F.min("row_id").alias("first_id"))
            .withColumn("file_name", F.expr(_build_export_name_sql("path")))
            .withColumn(
                "lines_before", F.zeroifnull(F.sum("lines").over(preceding_blocks))
            )
        )
        with cached(blocks):
            yield lines.join(
                broadcast_if_small(blocks, blocks.count()), ["path", "block"]
            ).selectExpr(
                "file_name",
                "lines_before + row_id - first_id + 1 AS line_no",
                *raw_df.drop("path", "block").columns,
            )


def write_files(
    lines: DataFrame, directory: Location, partition_by: Sequence[str] = ()
) -> None:
    """Write a DataFrame of lines back out as exports in a new directory. Large exports are split into part files."""
    with directory.parent.draft() as staging_dir:
        partition_cols = [*partition_by, "file_name"]
        ordered = lines.repartitionByRange("file_name", "line_no").sortWithinPartitions(
            *partition_cols, "line_no"
        )
        ordered.select(*partition_cols, "line_text").write.partitionBy(
            *partition_cols
        ).text(staging_dir.path)
        staging_dir.move_to(directory)


def write_export(text_df: DataFrame, directory: Location, stem: str) -> None:
    """Write a single text column as the next export, one part file per task, unless it matches the latest export.

    The export name consists of ``stem``, a sequence number and a fingerprint of the lines.
    """
    prefix = f"file_name={quote(stem, safe='')}-"
    suffix = f"-{fingerprint(text_df)}.jsonl"
    existing = [name for name in directory.names() if name.startswith(prefix)]
    if not (existing and existing[-1].endswith(suffix)):
        with directory.draft() as staging_dir:
            text_df.write.text(staging_dir.path)
            staging_dir.move_to(directory / f"{prefix}{len(existing):04d}{suffix}")


def _with_file_metadata(text_df: DataFrame, directory: Location) -> DataFrame:
    path_expr = f"regexp_replace(_metadata.file_path, '^[^/]*+(//[^/]*+)?+(/[^/]++){{{directory.depth}}}', '') AS path"
    return text_df.selectExpr(
        path_expr, "_metadata.file_block_start AS block", "value AS line_text"
    )


def _build_export_name_sql(path: str) -> str:
    """Build SQL to extract an export's name, which is escaped once in the URI and again as a partition value."""

    def unescape(expr: str) -> str:
        return f"url_decode(replace({expr}, '+', '%2B'))"

    partition_value = f"regexp_extract({path}, '/file_name=([^/]+)/[^/]+$')"
    return f"""CASE {partition_value} WHEN '' THEN {unescape(f"substring({path}, 2)")}
                    WHEN '__HIVE_DEFAULT_PARTITION__' THEN ''
                    ELSE {unescape(unescape(partition_value))} END"""
