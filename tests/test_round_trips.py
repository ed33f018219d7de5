"""End-to-end tests that one job's output can be consumed by another."""

import json
import random

import pytest

from rowtide.cli import main
from rowtide.operators import identity, source_dump
from rowtide.plans import JOBS
from rowtide.plans.workspace import Workspace
from rowtide.schemas import USER_CHANGES_SCHEMA, USER_LOOKUP_SCHEMA
from rowtide.sinks.keyed_table import KeyedTable
from rowtide.sinks.tables import AppendOnlyTable, VersionedTable
from rowtide.sources.topics import FolderTopic
from tests.rows import timestamp_at, make_change, envelope, frame, values


def publish_and_sync(folder, *extra_args):
    subfolders = {
        "files": "exports",
        "topic": "topic",
        "target": "users",
        "checkpoint": "checkpoint",
        "reports": "reports",
    }
    path_args = (
        f"--{option}={(folder / name).path}" for option, name in subfolders.items()
    )
    main(["publish-and-sync", "--catch-up", *path_args, *extra_args])


def test_catch_up_with_staging_applies_all_changes(folder, tmp_path):
    (tmp_path / "exports").mkdir()
    for user_id in "ab":
        (tmp_path / "exports" / f"{user_id}.jsonl").write_text(
            envelope("c", user_id, "name", 1)
        )
        publish_and_sync(folder, f"--staging={tmp_path / 'staging'}")
    assert values(KeyedTable(folder / "users").read(), "user_id") == [("a",), ("b",)]


def test_cli_syncs_with_lookup_table(spark, folder, tmp_path):
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "1.jsonl").write_text(
        f"{envelope('c', 'a', 'Ada', 1)}\n{envelope('c', 'b', 'Bo', 2)}"
    )
    (folder / "lookup").publish(
        frame(spark, USER_LOOKUP_SCHEMA, [(1, "a", "gold", timestamp_at(0))])
    )
    publish_and_sync(folder, f"--lookup={tmp_path / 'lookup'}")
    assert values(KeyedTable(folder / "users").read(), "user_id", "enriched_data") == [
        ("a", "gold")
    ]
    assert values(
        AppendOnlyTable(folder / "reports" / "enrichment_errors").read(), "user_id"
    ) == [("b",)]


def test_cli_syncs_table_with_custom_schema(folder, tmp_path, capsys):
    changes = [
        {"op": op, "after": {"item": 7, "first": count, "count": count}}
        for op, count in (("c", 1), ("u", 2))
    ]
    rows = [
        (0, None, json.dumps(change), str(index))
        for index, change in enumerate(changes)
    ]
    routed_df = frame(
        folder.spark,
        "partition_id bigint, msg_key string, msg_value string, origin string",
        rows,
    )
    FolderTopic(folder / "topic").create_if_missing(1).send(routed_df, ["origin"])
    path_args = (
        f"--{name}={tmp_path / name}"
        for name in ("topic", "target", "checkpoint", "reports")
    )
    schema_args = (
        "--schema=item int, first int, count int",
        "--key=item",
        "--insert-only=first",
    )
    main(["sync", "--catch-up", *path_args, *schema_args])
    main(["show", f"--target={tmp_path / 'target'}", "--key=item"])
    assert "|7   |1    |2    |" in capsys.readouterr().out


def test_exports_are_applied_incrementally_across_runs(folder, tmp_path):
    def export_and_sync(file_name, *changes):
        lines = (
            json.dumps(
                {
                    "op": op,
                    image_field: {"userId": user_id, "name": name},
                    "timestamp": timestamp_at(seconds).isoformat(),
                }
            )
            for seconds, op, image_field, user_id, name in changes
        )
        (tmp_path / "exports" / file_name).write_text("\n".join(lines))
        publish_and_sync(folder)

    (tmp_path / "exports").mkdir()
    export_and_sync(
        "1.jsonl",
        (1, "c", "after", "a", "Ada"),
        (2, "c", "after", "b", "Bo"),
        (3, "u", "after", "b", "Bo Lind"),
    )
    export_and_sync(
        "2.jsonl",
        (4, "u", "after", "a", "Ada Moss"),
        (5, "d", "before", "b", "Bo Lind"),
    )
    assert values(KeyedTable(folder / "users").read()) == [
        ("a", "Ada Moss", "ENRICHED-a", timestamp_at(1), timestamp_at(4))
    ]


def test_syncing_snapshot_diff_reconciles_target_with_source_dump(
    spark, folder, hard_dir
):
    workspace = Workspace(spark, hard_dir)
    target = KeyedTable(folder / "users")
    target.create_if_missing(workspace.table("enriched_user"))

    main(["run", "snapshot_diff_to_changes", "--data", hard_dir, "--out", folder.path])
    publish_and_sync(folder)

    reconciliation_df = source_dump.reconcile_users(
        workspace.table("legacy_users"), target.read()
    )
    assert values(reconciliation_df.select("verdict").distinct()) == [("equal",)]


@pytest.mark.parametrize(
    ("name", "mark"),
    [("refresh_enrichment", "refreshed"), ("load_metrics_history", "is_new")],
)
def test_job_is_idempotent_on_its_own_output(spark, folder, hard_dir, name, mark):
    first_run_df = JOBS[name](spark, hard_dir, folder.path)
    second_run_df = JOBS[name](spark, f"{folder.path},{hard_dir}", folder.path)
    assert not first_run_df.where(mark).isEmpty()
    assert second_run_df.where(mark).isEmpty()
    assert values(second_run_df.drop(mark)) == values(first_run_df.drop(mark))


def test_long_id_chain_resolves_in_few_iterations(spark, folder):
    ids = [f"id-{number:04}" for number in random.Random(2).sample(range(1500), 1500)]
    id_changes = frame(
        spark,
        "seq bigint, old_user_id string, new_user_id string",
        zip(range(1499), ids, ids[1:]),
    )

    chains = identity.resolve_id_chains(id_changes, folder / "chains")
    assert values(chains, "seq", "final_user_id", "hops") == [
        (seq, ids[-1], 1499 - seq) for seq in range(1499)
    ]
    groups = identity.group_linked_ids(id_changes, folder / "groups")
    assert values(groups) == [(user_id, "id-0000", 1500) for user_id in sorted(ids)]
    assert all(len((folder / name).names()) <= 14 for name in ("chains", "groups"))


def test_cli_passes_typed_parameters(spark, folder, hard_dir):
    moments_arg = "moments=2025-05-12T20:00,2025-05-12T23:00+02:00"
    main(
        [
            "run",
            "users_as_of",
            "--data",
            hard_dir,
            "--result",
            folder.path,
            "--set",
            moments_arg,
        ]
    )
    assert values(VersionedTable(folder).read().select("as_of").distinct()) == [
        (timestamp_at(2 * 3600),),
        (timestamp_at(3 * 3600),),
    ]
    with pytest.raises(SystemExit, match="no parameter"):
        main(["run", "users_as_of", "--data", hard_dir, "--set", "colour=red"])


def test_cli_lists_all_jobs(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        JOBS
    )
