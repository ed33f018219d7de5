"""Track what has been published from each export, using one row per export rather than per line.

An export is identified by its name and contents. If it starts with exactly the lines already published under that
name, only the appended lines are new. Otherwise it is a new version (``edition``) of that name, and every line is new.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.location import Location
from rowtide.operators.skew import broadcast_if_small
from rowtide.sinks.tables import AppendOnlyTable

_LINE_HASH_EXPR = "xxhash64(line_no, msg_value)"
_ORIGIN_EXPR = (
    "concat(file_name, if(edition = 0, '', concat('#', edition)), ':', line_no)"
)


class Manifest:
    """A write-ahead log with one load per publisher run, written before sending and marked done afterwards."""

    def __init__(self, location: Location):
        self._runs = AppendOnlyTable(location / "runs")
        self._done = location / "done"

    @contextmanager
    def publishing(self, lines: DataFrame) -> Iterator[tuple[DataFrame, bool]]:
        """Yield the unpublished lines with their ``origin``, and whether the topic may already contain some of them.

        Duplicates are possible if the manifest is new or a run that was sending one of these exports did not finish.
        ``lines`` must be cached.
        """
        runs = self._runs.loads()
        run_id = f"{len(runs):010d}"
        unfinished = sorted(set(runs) - set(self._done.names()))
        exports = lines.groupBy("file_name").agg(
            F.expr("max(line_no) AS last_line"),
            F.expr(f"min_by({_LINE_HASH_EXPR}, line_no) AS first_hash"),
            F.expr(f"bit_xor({_LINE_HASH_EXPR}) AS fingerprint"),
        )
        if runs:
            self._runs.append(
                run_id,
                _find_unpublished_exports(
                    exports, lines, self._runs.read_except(unfinished)
                ),
            )
            exports = self._runs.read(run_id)
            unsent = lines.join(
                broadcast_if_small(exports, exports.count()), "file_name"
            ).where("line_no >= from_line")
            needs_dedup = any(
                not exports.join(self._runs.read(run), "file_name").isEmpty()
                for run in unfinished
            )
        else:
            initial_version = {"edition": F.lit(0), "from_line": F.lit(-(2**63))}
            self._runs.append(run_id, exports.withColumns(initial_version))
            unsent = lines.withColumns(initial_version)
            needs_dedup = True
        yield unsent.selectExpr(
            *lines.columns, f"{_ORIGIN_EXPR} AS origin"
        ), needs_dedup
        (self._done / run_id).make_folder()


def _find_unpublished_exports(
    exports: DataFrame, lines: DataFrame, published: DataFrame
) -> DataFrame:
    """Return the exports that have unpublished lines, with their ``edition`` and starting line (``from_line``)."""
    latest_entry = F.expr("max(struct(last_line, edition, fingerprint)) AS earlier")
    entries = published.groupBy("file_name", "first_hash", "edition").agg(latest_entry)
    fingerprints = published.select("file_name", "last_line", "fingerprint")
    changed = exports.join(fingerprints, fingerprints.columns, "left_anti")
    candidates = changed.join(entries, ["file_name", "first_hash"]).where(
        "earlier.last_line < last_line"
    )
    prefix_matches = (
        lines.join(
            broadcast_if_small(
                candidates.select("file_name", "earlier"), candidates.count()
            ),
            "file_name",
        )
        .where("line_no <= earlier.last_line")
        .groupBy("file_name", "earlier")
        .agg(F.expr(f"bit_xor({_LINE_HASH_EXPR}) AS beginning"))
        .where("beginning = earlier.fingerprint")
        .groupBy("file_name")
        .agg(F.max("earlier").alias("earlier"))
    )
    return (
        changed.join(prefix_matches, "file_name", "left")
        .join(
            published.groupBy("file_name").agg(
                F.expr("max(edition) + 1 AS next_edition")
            ),
            "file_name",
            "left",
        )
        .selectExpr(
            *exports.columns,
            "coalesce(earlier.edition, next_edition, 0) AS edition",
            f"coalesce(earlier.last_line + 1, {-(2**63)}L) AS from_line",
        )
        .where("from_line <= last_line")
    )
