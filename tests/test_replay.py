"""Tests for change replay, checked against a sequential reference implementation."""

import itertools
import random

import pytest

from rowtide.operators import history
from rowtide.operators.bulk import HybridReplay
from rowtide.operators.changes import flatten_and_enrich
from rowtide.operators.replay import Replay
from rowtide.schemas import ENRICHED_USER_SCHEMA, USER_CHANGES_SCHEMA
from tests.rows import timestamp_at, make_change, frame, make_user, values


def run_replay(spark, changes, existing_users=(), order=("seq",), method=Replay):
    return method.of(
        flatten_and_enrich(frame(spark, USER_CHANGES_SCHEMA, changes)),
        frame(spark, ENRICHED_USER_SCHEMA, existing_users),
        order,
    )


def replay_sequentially(changes, existing_users):
    """Apply changes one at a time and return the final table and each change's outcome."""
    table = {row[0]: row for row in existing_users}
    outcomes = []
    for seq, _, user_id, op, before, after, _, _ in sorted(changes):
        name = (after or before)["name"]
        if op in ("u", "d") and user_id not in table:
            outcome = "ignored"
        elif op == "d":
            outcome = "deleted"
            del table[user_id]
        elif name is None or op not in ("c", "u") or op == "c" and user_id in table:
            outcome = "rejected"
        else:
            outcome = "inserted" if op == "c" else "updated"
            created_at = timestamp_at(seq) if op == "c" else table[user_id][3]
            table[user_id] = (
                user_id,
                name,
                f"ENRICHED-{user_id}",
                created_at,
                timestamp_at(seq),
            )
        outcomes.append((seq, outcome))
    return sorted(table.values()), outcomes


@pytest.fixture(scope="module")
def all_short_histories():
    """Build every history of up to four valid or invalid changes, plus one long history, for existing and new users."""
    change_types = [
        ("c", True),
        ("u", True),
        ("d", False),
        ("c", False),
        ("u", False),
        ("r", True),
    ]
    histories = [
        steps
        for length in range(5)
        for steps in itertools.product(change_types, repeat=length)
    ]
    histories.append(random.Random(3).choices(change_types, k=3000))
    seq_counter = itertools.count(1)
    changes = []
    existing_users = []
    for history_id, steps in enumerate(histories):
        existing_users.append(make_user(f"old-{history_id}", "stored"))
        for user_id, (op, has_name) in itertools.product(
            (f"old-{history_id}", f"new-{history_id}"), steps
        ):
            seq = next(seq_counter)
            changes.append(
                make_change(seq, op, user_id, f"name-{seq}" if has_name else None)
            )
    return changes, existing_users


@pytest.mark.parametrize("method", [Replay, HybridReplay])
def test_replay_matches_sequential_reference(
    spark, either_size, all_short_histories, method
):
    changes, existing_users = all_short_histories
    expected_table, expected_outcomes = replay_sequentially(changes, existing_users)
    replay = run_replay(spark, changes + changes[::7], existing_users, method=method)
    assert values(replay.table().drop("lane")) == expected_table
    assert values(replay.outcomes(), "seq", "outcome") == expected_outcomes

    merged_rows = {row[0]: (*row, False) for row in existing_users} | {
        row[0]: row for row in values(replay.delta())
    }
    assert (
        sorted(row[:-1] for row in merged_rows.values() if not row[-1])
        == expected_table
    )


def test_replay_applies_common_lifecycles(spark):
    changes = [
        make_change(1, "c", "created", "Ada"),
        make_change(2, "c", "updated", "Bo"),
        make_change(3, "c", "deleted", "Cy"),
        make_change(4, "c", "all three", "Di"),
        make_change(5, "u", "updated", "Bo Lind"),
        make_change(6, "u", "all three", "Di Moss"),
        make_change(7, "d", "deleted"),
        make_change(8, "d", "all three"),
    ]
    assert values(run_replay(spark, changes).table()) == [
        ("created", "Ada", "ENRICHED-created", timestamp_at(1), timestamp_at(1)),
        ("updated", "Bo Lind", "ENRICHED-updated", timestamp_at(2), timestamp_at(5)),
    ]


def test_length_limits_count_code_points(spark):
    changes = [
        make_change(1, "c", "😀" * 64, "😀" * 255),
        make_change(2, "c", "x" * 65),
        make_change(3, "c", "a", "n" * 256),
        make_change(4, "c", "", ""),
        make_change(5, "d", None),
    ]
    reasons = values(run_replay(spark, changes).outcomes(), "seq", "reason")
    assert reasons == [
        (1, None),
        (2, "long_user_id"),
        (3, "long_name"),
        (4, None),
        (5, "null_key"),
    ]


def test_after_image_fields_do_not_fall_back_to_before_image(spark):
    before_image = {"user_id": "a", "name": "Ada", "created_ms": 1, "modified_ms": 1}
    changes = [
        make_change(1, "u", "a", None, before=before_image),
        make_change(2, "u", "moved", "Ada", before=before_image),
    ]
    replay = run_replay(spark, changes, [make_user("a", "stored")])
    assert values(replay.table()) == [make_user("a", "stored")]
    assert values(replay.outcomes(), "seq", "outcome") == [
        (1, "rejected"),
        (2, "ignored"),
    ]


def test_missing_timestamps_default_to_event_time(spark):
    image = {"user_id": "a", "name": "Ada", "created_ms": None, "modified_ms": 0}
    assert values(run_replay(spark, [make_change(9, "c", "a", after=image)]).table())[
        0
    ][3:] == (timestamp_at(9), timestamp_at(9))


def test_out_of_range_timestamp_is_rejected_without_failing_job(spark):
    image = {
        "user_id": "a",
        "name": "Ada",
        "created_ms": 2**63 - 1,
        "modified_ms": -(2**63),
    }
    replay = run_replay(
        spark, [make_change(1, "c", "a", after=image), make_change(2, "c", "b")]
    )
    assert values(replay.table(), "user_id") == [("b",)]
    assert values(replay.outcomes(), "seq", "reason") == [
        (1, "time_out_of_range"),
        (2, None),
    ]


def test_only_event_time_ordering_handles_late_update(spark):
    changes = [
        make_change(1, "c", "a"),
        make_change(2, "u", "a", "new", happened=30),
        make_change(3, "u", "a", "old", happened=20),
    ]
    assert values(run_replay(spark, changes).table(), "name") == [("old",)]
    assert values(
        run_replay(spark, changes, order=("event_ms", "seq")).table(), "name"
    ) == [("new",)]


def test_compacted_log_rebuilds_same_table(spark, all_short_histories):
    changes, existing_users = all_short_histories
    retained_seqs = {
        seq
        for (seq,) in values(
            history.find_minimal_changes(run_replay(spark, changes, existing_users))
        )
    }
    compacted = [row for row in changes if row[0] in retained_seqs]
    assert (
        replay_sequentially(compacted, existing_users)[0]
        == replay_sequentially(changes, existing_users)[0]
    )
    assert (
        max(
            len(list(rows))
            for _, rows in itertools.groupby(compacted, key=lambda row: row[2])
        )
        == 3
    )
