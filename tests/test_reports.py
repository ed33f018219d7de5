"""Tests for side outputs and reports, checked against hand-computed expected rows."""

from tests.rows import timestamp_at, make_change, ms, make_record, make_user, values


def test_rejected_changes_are_written_with_reasons(given):
    changes = [
        make_change(1, "u", "a", "fine"),
        make_change(61, "c", "a"),
        make_change(62, "r", "a"),
        make_change(63, "c", "b", None),
    ]
    given.add(
        enriched_user=[make_user("a", "Ada")],
        user_changes=[*changes, make_change(64, "u", None)],
        staged_changes=[],
    )

    given.run("apply_changes")
    rejected = [
        (61, "a", "duplicate_create"),
        (62, "a", "bad_op"),
        (63, "b", "null_name"),
        (64, None, "null_key"),
    ]
    assert values(given.written("quarantine"), "seq", "user_id", "reason") == rejected
    given.run("stage_changes")
    assert values(given.written("set_aside"), "seq", "reason") == [
        (62, "bad_op"),
        (64, "null_key"),
    ]
    assert values(given.run("sync_users_until_error"), "name", "failed_batch_id") == [
        ("fine", 1)
    ]
    assert values(given.written("failure")) == [(1, 61, "c", "a", "duplicate_create")]


def test_bulk_loads_quarantine_rejected_changes(given):
    writes = [("c", "a", "Al"), ("c", "b", "Bo"), ("c", "b", "Bea"), ("c", "c", None)]
    writes += [("u", "a", None), ("u", "absent", None)]
    staged_rows = [(seq, *write, "data", 0, 0, 0) for seq, write in enumerate(writes)]
    given.add(enriched_user=[make_user("a", "Ada")], staged_changes=staged_rows)
    given.run("apply_creates")
    expected = [(0, "duplicate_create"), (2, "duplicate_create"), (3, "null_name")]
    assert values(given.written("set_aside"), "seq", "reason") == expected
    given.run("apply_updates")
    assert values(given.written("set_aside"), "seq", "reason") == [(4, "null_name")]


def test_source_dump_jobs_report_invalid_rows_and_differences(given):
    source_rows = [
        ("same", "n", ms(-200), 0),
        ("renamed", "new", 0, 0),
        ("retimed", "n", 5, 0),
        ("new", "n", 0, 0),
    ]
    existing_users = [
        make_user(user_id, "n") for user_id in ("same", "renamed", "retimed", "gone")
    ]
    invalid_rows = [
        ("x" * 65, "n", 0, 0),
        ("nameless", None, 0, 0),
        ("ageless", "n", 2**62, 0),
    ]
    given.add(legacy_users=source_rows + invalid_rows, enriched_user=existing_users)
    given.run("initial_load")
    assert values(given.written("quarantine"), "reason") == [
        ("long_user_id",),
        ("null_name",),
        ("time_out_of_range",),
    ]
    given.run("reconcile_with_source")
    assert values(given.written("differences"), "user_id", "verdict") == [
        ("gone", "missing_in_source"),
        ("new", "missing_in_target"),
        ("renamed", "name_differs"),
        ("retimed", "time_differs"),
    ]


def test_consumer_lag_and_partition_load(given):
    keyed_records = [
        (offset, 0, "users", key, "é", timestamp_at(offset))
        for offset, key in ((1, "b"), (5, "a"), (9, "b"), (9, "b"))
    ]
    given.add(change_topic=[*keyed_records, make_record(20, None, partition=1)])
    given.add(topic_partitions=[(0, 4), (1, None), (2, 7), (3, 0)])
    zero_lag_rows = [(partition, 0, None, None, 0) for partition in (2, 3)]
    assert values(given.run("consumer_lag")) == [
        (0, 2, 5, timestamp_at(5), 15_000),
        (1, 1, 20, timestamp_at(20), 0),
        *zero_lag_rows,
    ]
    zero_load_rows = [(partition, 0, 0, 0, None, 0, 0.0) for partition in (2, 3)]
    assert values(given.run("partition_load")) == [
        (0, 3, 6, 2, "b", 2, 3.0),
        (1, 1, 0, 0, None, 0, 1.0),
        *zero_load_rows,
    ]


def test_lateness_and_lifecycle_patterns(given):
    events = [("c", "a", 100), ("u", "a", 99), ("u", "a", 94), ("d", "b", 30)]
    changes = [
        make_change(seq, op, user_id, happened=event_time)
        for seq, (op, user_id, event_time) in enumerate(events)
    ]
    given.add(user_changes=[*changes, changes[3], make_change(200, "c", "b")])
    expected_lateness = [
        (1, 5, 2),
        (5, 5, 2),
        (30, 5, 1),
        (60, 5, 1),
        (300, 5, 0),
        (1800, 5, 0),
    ]
    assert (
        values(given.run("measure_lateness"), "delay_s", "changes", "late_changes")
        == expected_lateness
    )
    assert values(given.run("lifecycle_patterns")) == [
        ("cu", 1, 3, 0),
        ("other", 1, 2, 2),
    ]


def test_user_history_and_rollback(given):
    bad_changes = [
        make_change(7200, "u", "a", "faulty"),
        make_change(7201, "d", "b"),
        make_change(7202, "c", "c", "Cy"),
    ]
    given.add(
        enriched_user=[make_user("a", "Ada"), make_user("b", "Bo")],
        user_changes=[make_change(1, "u", "a", "good"), *bad_changes],
    )
    assert values(given.run("user_history")) == [
        ("a", 1, "Ada", None, timestamp_at(1), "u"),
        ("a", 2, "good", timestamp_at(1), timestamp_at(7200), "u"),
        ("a", 3, "faulty", timestamp_at(7200), None, None),
        ("b", 1, "Bo", None, timestamp_at(7201), "d"),
        ("c", 1, "Cy", timestamp_at(7202), None, None),
    ]
    assert values(
        given.run("undo_changes_since"),
        "user_id",
        "action",
        "name",
        "last_modified_timestamp",
    ) == [
        ("a", "replace", "good", timestamp_at(1)),
        ("b", "insert", "Bo", timestamp_at(-100)),
        ("c", "delete", None, None),
    ]


def test_slow_commits_are_detected_against_trailing_median(given):
    durations = [
        (10, "SUCCESS"),
        (900, "SUCCESS"),
        (20, "SUCCESS"),
        (30, "SUCCESS"),
        (40, "SUCCESS"),
        (999, "FAILED"),
    ]
    durations += [(90, "SUCCESS"), (106, "SUCCESS")]
    attempts = [
        (run, "w", timestamp_at(run), run, status, 1, 0, 0, duration, 0, 0)
        for run, (duration, status) in enumerate(durations)
    ]
    given.add(sink_metrics=attempts)
    assert values(given.run("find_slow_commits")) == [(7, "w", 106, 35.0)]
