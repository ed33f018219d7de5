"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from rowtide.plans import JOBS
from rowtide.plans.applying import replay_by_arrival
from rowtide.plans.workspace import Workspace
from rowtide.schemas import UPDATED_COLUMNS
from rowtide.session import BROADCAST_ROWS, BUCKET_ROWS, configured
from rowtide.sinks.keyed_table import KeyedTable


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, flags=re.MULTILINE))


def test_replay_uses_one_shuffle_and_one_window(spark, hard_dir, plan_of):
    plan = plan_of(replay_by_arrival(Workspace(spark, hard_dir)).table())
    assert [count_operators(plan, name) for name in ("Exchange", "Sort", "Window")] == [
        1,
        1,
        1,
    ]


@pytest.mark.parametrize(
    "name",
    [
        "enrich_as_of_event_time",
        "find_ignored_changes",
        "find_sink_outages",
        "net_changes_per_batch",
        "sequence_by_key",
    ],
)
def test_multiple_windows_share_one_shuffle(spark, hard_dir, plan_of, name):
    assert count_operators(plan_of(JOBS[name](spark, hard_dir)), "Exchange") == 1


@pytest.mark.parametrize("name", ["find_ignored_changes", "net_changes_per_batch"])
def test_multiple_aggregations_over_hot_keys_scan_each_input_once(
    spark, hard_dir, plan_of, as_if_large, name
):
    scanned_tables = re.findall(
        r"Location: .*/([\w.]+)]", plan_of(JOBS[name](spark, hard_dir))
    )
    assert set(scanned_tables) == {
        "hot_rows",
        "enriched_user.parquet",
        "user_changes.parquet",
    }
    assert (
        scanned_tables.count("enriched_user.parquet")
        == scanned_tables.count("user_changes.parquet")
        == 1
    )


def test_two_sort_orders_over_hot_keys_scan_change_feed_once(
    spark, hard_dir, plan_of, as_if_large
):
    scanned_tables = re.findall(
        r"Location: .*/([\w.]+)]", plan_of(JOBS["sequence_by_key"](spark, hard_dir))
    )
    assert [table for table in scanned_tables if table != "hot_rows"] == [
        "user_changes.parquet"
    ]
    assert "hot_rows" in scanned_tables


def test_nested_schema_pruning_skips_unused_image_fields(spark, hard_dir, plan_of):
    assert "after_image:struct<user_id:string>" in plan_of(
        JOBS["lifecycle_patterns"](spark, hard_dir)
    )


def test_find_duplicate_creates_pushes_down_op_filter(spark, hard_dir, plan_of):
    assert "PushedFilters: [In(op, [c,d])]" in plan_of(
        JOBS["find_duplicate_creates"](spark, hard_dir)
    )


@pytest.mark.parametrize(
    "name", ["decode_changes", "detect_unknown_fields", "find_misrouted_records"]
)
def test_each_message_is_parsed_once(spark, hard_dir, plan_of, name):
    assert plan_of(JOBS[name](spark, hard_dir)).count("parseJson") == 1


def test_lookup_uses_broadcast_join_only_within_row_limit(
    spark, hard_dir, folder, plan_of
):
    workspace = Workspace(spark, hard_dir)
    target = KeyedTable(folder)
    target.create_if_missing(workspace.table("enriched_user"))
    keys_df = workspace.table("staged_changes").select("user_id")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        small_load_plan = plan_of(
            target.rows_for(keys_df, BROADCAST_ROWS.default, without=UPDATED_COLUMNS)
        )
        large_load_plan = plan_of(target.rows_for(keys_df, BROADCAST_ROWS.default + 1))
    assert count_operators(small_load_plan, "BroadcastHashJoin") == 1
    assert "enriched_data" not in small_load_plan
    assert count_operators(large_load_plan, "BroadcastHashJoin") == 0


def test_lookup_uses_bucketed_join_above_broadcast_limit(spark, folder, plan_of):
    target = KeyedTable(folder / "it's", "id", "id bigint, size bigint")
    keys_df = spark.range(990, 1010)
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", BUCKET_ROWS.key: "400"}
    ):
        target.create_if_missing(spark.range(1000).selectExpr("id", "id AS size"))
        matched_df = target.rows_for(keys_df, BROADCAST_ROWS.default + 1)
        plan = plan_of(matched_df)
        assert sorted(matched_df.collect()) == [(key, key) for key in range(990, 1000)]
    assert "Bucketed: true" in plan
    assert not any(
        "size#" in shuffle_input
        for shuffle_input in re.findall(r"\) Exchange\n(Input.*)", plan)
    )
