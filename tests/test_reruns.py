"""Tests for rerunning a job against the same output folder after its input has changed."""

import pytest

from rowtide.sinks.tables import AppendOnlyTable
from rowtide.sources.change_files import scan_files
from tests.rows import timestamp_at, envelope, ms, make_user, values


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        ("publish_change_files", "log_offset", [0, 1, 2]),
        ("ingest_change_files", "lines", [1, 1, 2]),
    ],
)
def test_rerun_reads_new_files_and_appended_lines(given, job, column, expected):
    def make_line(file_name, line_no):
        return (
            file_name,
            line_no,
            envelope("c", f"{file_name}{line_no}", f"line {line_no} of {file_name}", 1),
        )

    given.add(topic_partitions=[(0, None)], change_lines=[make_line("a", 1)])
    given.run(job)
    given.add(change_lines=[make_line("a", 2), make_line("b", 1)])
    assert [value for (value,) in values(given.run(job), column)] == expected


def test_rerun_loads_and_exports_new_source_dump(given):
    given.add(enriched_user=[], legacy_users=[("a", "Ada", 1, 1), ("b", "Bo", 1, 1)])
    given.run("initial_load")
    given.run("snapshot_diff_to_changes")
    given.replace(
        legacy_users=[("a", "Ada L.", 1, 2), ("c", "Cy", 1, 1), ("d", "Di", 1, 1)]
    )
    assert values(given.run("initial_load"), "name") == [("Ada L.",), ("Cy",), ("Di",)]

    exports = given.out / "exports"
    assert (
        given.run("snapshot_diff_to_changes").count()
        == given.run("snapshot_diff_to_changes").count()
        == 3
    )
    assert [scan_files(exports / name).count() for name in exports.names()] == [2, 3]


@pytest.fixture
def errors(given):
    payloads = {
        "a": envelope("u", "a", "old fix", 1),
        "b": envelope("c", "b", "Bo", 2),
        "c": envelope("c", "c", "Cy", 3),
    }
    error_rows = [
        (seq, 0, user_id, payload, "lookup_miss")
        for seq, (user_id, payload) in enumerate(payloads.items())
    ]
    lookup_rows = [(1, "a", "gold", timestamp_at(0)), (2, "b", "gold", timestamp_at(0))]
    given.add(
        enrichment_errors=error_rows,
        user_lookup=lookup_rows,
        enriched_user=[make_user("a", "Ada")],
    )
    return error_rows


def test_redrive_removes_resolved_rows_from_error_table(given, errors):
    for _ in range(2):
        given.run("redrive_enrichment_errors")
        assert values(given.written("enrichment_errors")) == errors[2:]
    assert AppendOnlyTable(given.out / "redriven").read().count() == 2
    assert values(given.run("enrichment_error_backlog", given.out), "changes") == [(1,)]


def test_released_changes_are_applied_once(given, errors):
    assert values(given.run("reapply_released_changes"), "name") == [
        ("Bo",),
        ("old fix",),
    ]
    given.replace(
        enriched_user=[("a", "newer", "gold", timestamp_at(-200), timestamp_at(500))]
    )
    given.replace(user_lookup=[(3, "c", "silver", timestamp_at(0))])
    result_df = given.run("reapply_released_changes").selectExpr(
        "name", "unix_millis(last_modified_timestamp)"
    )
    assert values(result_df) == [("Cy", ms(3)), ("newer", ms(500))]
