"""Tests that Parquet table writes are atomic and idempotent, and never delete another writer's data."""

import pytest
from pyspark.sql.types import StructType

from rowtide.location import create_scratch_location
from rowtide.sinks.keyed_table import KeyedTable
from rowtide.sinks.tables import AppendOnlyTable, VersionedTable
from tests.rows import frame, values

SCHEMA = "id string, size bigint"


def commit(table, load_id, *rows, schema=SCHEMA):
    with table.transaction(load_id) as transaction:
        transaction.stage(
            frame(table.location.spark, f"{schema}, _removed boolean", rows)
        )
        transaction.commit()


def test_failed_write_leaves_no_partial_output(spark, folder):
    with pytest.raises(Exception, match="midway"):
        (folder / "table").publish(
            spark.range(0, 4, 1, 4).selectExpr(
                "if(id = 3, raise_error('midway'), id) AS id"
            )
        )
    assert folder.names() == []


def test_location_discards_only_its_own_output(spark, folder):
    location = folder / "table"
    location.publish(spark.range(1))
    (folder / "table").discard()
    assert location.exists()
    with pytest.raises(FileExistsError):
        (folder / "table").publish(spark.range(2))
    location.discard()
    assert not location.exists()


def test_scratch_location_uses_checkpoint_dir_with_warehouse_fallback(
    spark, folder, monkeypatch
):
    # Patch the getters because these settings cannot be changed on a running session.
    settings = {
        "spark.checkpoint.dir": (folder / "shared").path,
        "spark.sql.warehouse.dir": (folder / "store").path,
    }
    monkeypatch.setattr(spark.conf, "get", settings.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert create_scratch_location(spark).parent.name == "shared"
    del settings["spark.checkpoint.dir"]
    assert create_scratch_location(spark).parent.name == "store"


def test_append_is_idempotent_per_load_id(spark, folder):
    table = AppendOnlyTable(folder / "log", SCHEMA)
    assert values(table.read()) == []
    for load_id, size in [("a/1", 1), ("b", 2), ("a/1", 3)]:
        table.append(load_id, frame(spark, SCHEMA, [("x", size)]))
    assert table.loads() == ["a/1", "b"]
    assert (
        values(table.read())
        == values(spark.read.parquet(table.location.path).drop("load"))
        == [("x", 1), ("x", 2)]
    )


def test_versioned_table_deletes_only_its_own_old_versions(spark, folder):
    VersionedTable(folder).replace(spark.range(9))
    table = VersionedTable(folder)
    for row_count in (1, 2, 3):
        table.replace(spark.range(row_count))
    assert table.versions() == [0, 2, 3]
    assert table.read().count() == 3


def test_readers_have_snapshot_isolation(spark, folder):
    table = KeyedTable(folder, "id", SCHEMA)
    table.create_if_missing(frame(spark, SCHEMA, [("a", 1)]))
    with table.transaction("load") as transaction:
        transaction.stage(
            frame(
                spark,
                f"{SCHEMA}, _removed boolean",
                [("a", None, True), ("b", 2, False)],
            )
        )
        pre_commit_df = table.read()
        transaction.commit()
    assert values(pre_commit_df) == [("a", 1)]
    assert values(table.read()) == [("b", 2)]


def test_compaction_preserves_rows_and_load_ids(spark, folder):
    table = KeyedTable(folder, "id", SCHEMA, most_deltas=2)
    table.create_if_missing()
    for step in range(9):
        commit(
            table,
            f"load-{step}",
            ("always", step, False),
            (str(step), 0, False),
            (str(step - 1), None, True),
        )

    reopened = KeyedTable(folder, "id", SCHEMA)
    assert values(reopened.read()) == [("8", 0), ("always", 8)]
    assert values(
        reopened.rows_for(frame(spark, "id string", [("7",), ("always",)]), 2)
    ) == [("always", 8)]
    assert all(reopened.has_load(f"load-{step}") for step in range(9))
    assert len(folder.names()) < 9


def test_small_loads_do_not_rewrite_large_table(spark, folder):
    table = KeyedTable(folder, "id", SCHEMA, most_deltas=2)
    table.create_if_missing(
        spark.range(50_000).selectExpr("string(id) AS id", "xxhash64(id) AS size")
    )
    for step in range(6):
        commit(table, f"load-{step}", ("always", step, False), (str(step), None, True))

    assert [name for name in folder.names() if "snapshot" in name] == [
        "0000000001-snapshot"
    ]
    assert (
        len(table.read().inputFiles()) < 20 and table.read().count() == 50_000 - 6 + 1
    )
    assert values(
        table.rows_for(frame(spark, "id string", [("0",), ("always",)]), 2)
    ) == [("always", 5)]
    assert all(table.has_load(f"load-{step}") for step in range(6))


def test_schema_widening_casts_existing_rows(spark, folder):
    table = KeyedTable(folder, "id", SCHEMA)
    table.create_if_missing(frame(spark, SCHEMA, [("old", 1)]))
    table.widen(StructType.fromDDL("size string, tier string"))
    commit(
        table,
        "load",
        ("new", "large", "top", False),
        schema="id string, size string, tier string",
    )
    assert values(table.read()) == [("new", "large", "top"), ("old", "1", None)]
    table.compact()
    assert values(table.read()) == [("new", "large", "top"), ("old", "1", None)]
