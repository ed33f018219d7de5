"""Tests for reading and publishing export files. All file contents, including malformed lines, are synthetic."""

import gzip

import pytest
from pyspark.sql import functions as F

from rowtide.session import configured
from rowtide.sinks.publisher import publish_files
from rowtide.sinks.tables import VersionedTable
from rowtide.sources.change_files import numbered_lines, scan_files
from rowtide.sources.topics import FolderTopic, KafkaTopic, from_kafka, to_kafka
from tests.rows import timestamp_at, envelope, frame, values


def test_line_order_is_preserved_across_file_splits(
    spark, folder, tmp_path, either_size
):
    input_lines = [f"line {number}" if number % 10 else "" for number in range(2000)]
    (tmp_path / "a b+c.jsonl").write_text("\n".join(input_lines) + "\n")
    (tmp_path / "crlf.jsonl").write_bytes(b"first\r\nlast")
    (tmp_path / "packed.jsonl.gz").write_bytes(gzip.compress(b"only\n"))

    with configured(
        spark, {"spark.sql.files.maxPartitionBytes": "1500"}
    ), numbered_lines(scan_files(folder)) as lines:
        assert values(lines) == [
            *(
                ("a b+c.jsonl", line_no, text)
                for line_no, text in enumerate(input_lines, start=1)
            ),
            ("crlf.jsonl", 1, "first"),
            ("crlf.jsonl", 2, "last"),
            ("packed.jsonl.gz", 1, "only"),
        ]


def test_export_part_files_are_read_in_numeric_order(folder, tmp_path):
    (tmp_path / "file_name=big").mkdir()
    for part in (9, 10):
        (tmp_path / "file_name=big" / f"part-{part}").write_text(f"from {part}\n")
    with numbered_lines(scan_files(folder)) as lines:
        assert values(lines) == [("big", 1, "from 9"), ("big", 2, "from 10")]


def test_republishing_sends_only_new_lines(folder, tmp_path):
    create = envelope("c", "u1", "Ada", 1)
    update = envelope("u", "u1", "Bo", 2)
    topic = FolderTopic(folder / "topic").create_if_missing(3)
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.jsonl").write_text(f"{create}\njunk\n{update}\n{update}\n")
    publish_files(folder / "in", topic, folder / "set_aside")
    (tmp_path / "in" / "2.jsonl").write_text(f"{create}\n")
    records = publish_files(
        folder / "in", topic.create_if_missing(99), folder / "set_aside"
    )

    assert values(
        records, "partition_id", "log_offset", "msg_key", "msg_value", "origin"
    ) == [
        (1, 0, "u1", create, "1.jsonl:1"),
        (1, 1, "u1", update, "1.jsonl:3"),
        (1, 2, "u1", update, "1.jsonl:4"),
        (1, 3, "u1", create, "2.jsonl:1"),
    ]
    assert values(VersionedTable(folder / "set_aside").read()) == [
        ("1.jsonl:2", "junk", "no_key")
    ]


@pytest.fixture
def publish(folder, tmp_path):
    """Return a helper that writes one create per user ID (a malformed line for "?") and publishes the top-level folder."""
    topic = FolderTopic(folder / "topic").create_if_missing(1)

    def write_and_publish(path, user_ids):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        lines = (
            "junk" if user_id == "?" else envelope("c", user_id, "name", 1)
            for user_id in user_ids
        )
        (tmp_path / path).write_text("\n".join(lines))
        return publish_files(
            folder / path.partition("/")[0], topic, folder / "set_aside"
        )

    return write_and_publish


def concat_keys(records):
    return "".join(key for _, key in values(records, "log_offset", "msg_key"))


def test_files_are_identified_by_name_and_contents(folder, publish):
    publish("d1/changes.jsonl", "ab?")
    assert concat_keys(publish("d2/changes.jsonl", "ay?z")) == "abayz"
    assert concat_keys(publish("d1/changes.jsonl", "ab?c")) == "abayzc"
    assert concat_keys(publish("d2/below/changes.jsonl", "w")) == "abayzcw"
    origins = values(VersionedTable(folder / "set_aside").read(), "origin")
    assert origins == [("changes.jsonl#1:3",), ("changes.jsonl:3",)]


def test_published_records_are_read_only_during_crash_recovery(
    tmp_path, publish, monkeypatch
):
    def send_and_crash(topic, routed_df, order_by):
        monkeypatch.undo()
        topic.send(routed_df, order_by)
        raise InterruptedError

    publish("in/1.jsonl", "a")
    monkeypatch.setattr(FolderTopic, "send", send_and_crash)
    with pytest.raises(InterruptedError):
        publish("in/2.jsonl", "bc")
    assert concat_keys(publish("in/2.jsonl", "bcd")) == "abcd"

    backups = {
        part: part.read_bytes()
        for part in (tmp_path / "topic").glob("load=*/*/*.parquet")
    }
    for part in backups:
        part.write_text("damaged on purpose, so that reading it would fail")
    records = publish("in/3.jsonl", "e")
    for part, contents in backups.items():
        part.write_bytes(contents)
    assert (
        concat_keys(records.sparkSession.read.parquet(str(tmp_path / "topic")))
        == "abcde"
    )


def test_one_task_sends_each_kafka_partition_in_order(spark):
    schema = "partition_id bigint, msg_key string, msg_value string, origin string, line_no bigint"
    routed_df = frame(
        spark,
        schema,
        [
            (line_no % 3, "k", f"{line_no:02}", "f", line_no)
            for line_no in reversed(range(30))
        ],
    )
    kafka_rows = (
        to_kafka(routed_df, ["line_no"], 3)
        .select(F.spark_partition_id(), "partition", "value")
        .collect()
    )
    assert kafka_rows == [
        (partition, partition, f"{line_no:02}")
        for partition in range(3)
        for line_no in range(partition, 30, 3)
    ]


def test_records_round_trip_through_kafka_rows(spark):
    schema = "partition_id bigint, msg_key string, msg_value string, origin string"
    routed_df = frame(spark, schema, [(2, "ä", "{}", "f:1")])
    kafka_df = to_kafka(routed_df, ["origin"], 3).select(
        F.col("key").cast("binary"),
        F.col("value").cast("binary"),
        F.lit("users").alias("topic"),
        "partition",
        F.lit(7).cast("bigint").alias("offset"),
        F.lit(timestamp_at(0)).alias("timestamp"),
        "headers",
    )
    assert values(from_kafka(kafka_df)) == [
        (7, 2, "users", "ä", "{}", timestamp_at(0), "f:1")
    ]


def test_kafka_options_use_earliest_offsets_and_idempotent_writes(spark):
    # The broker address is a placeholder; no connection is made.
    topic = KafkaTopic(
        spark, "broker.invalid:9092", "users", client={"security.protocol": "SSL"}
    )
    common_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SSL",
    }
    assert (
        topic.read_options().items()
        >= (
            common_options | {"subscribe": "users", "startingOffsets": "earliest"}
        ).items()
    )
    assert topic.write_options() == common_options | {
        "topic": "users",
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    }
