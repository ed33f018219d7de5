"""Tests for streaming jobs other than the sync: state recovery across restarts and idempotent batch retries."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from rowtide.operators import ordering
from rowtide.schemas import (
    CHANGE_TOPIC_SCHEMA,
    ENRICHED_USER_SCHEMA,
    SINK_METRICS_SCHEMA,
    USER_LOOKUP_SCHEMA,
)
from rowtide.sources.change_files import watch_files
from rowtide.streaming.feeds import (
    LateCreateMatcher,
    PrefetchEnricher,
    EventTimeReorderer,
    ResendDeduplicator,
)
from rowtide.streaming.intake import FileIngest, TopicArchive
from rowtide.streaming.monitors import (
    ChangeBurstMonitor,
    ChangeRateMonitor,
    CommitAlertMonitor,
)
from rowtide.streaming.replica import LastWriteWinsReplica
from tests.rows import (
    Feed,
    timestamp_at,
    make_change,
    envelope,
    frame,
    make_record,
    make_user,
    values,
)


@pytest.fixture
def feed(folder):
    return Feed(folder / "feed")


def catch_up_with_crash(job, stream):
    """Fail the job after it processes a batch but before the checkpoint commit, then restart it to retry the batch."""
    original_process = job.process

    def process_and_crash(batch_df, step):
        original_process(batch_df, step)
        raise RuntimeError("crash for the test")

    job.process = process_and_crash
    with pytest.raises(StreamingQueryException, match="crash for the test"):
        job.catch_up(stream)
    job.process = original_process
    job.catch_up(stream)


def test_resends_are_deduplicated_across_restarts(folder, feed):
    job = ResendDeduplicator(folder / "clean", folder / "checkpoint")
    job.catch_up(feed.add(make_change(0, "u", "a")))
    catch_up_with_crash(
        job,
        feed.add(make_change(600, "u", "a", happened=0), make_change(601, "u", "b")),
    )
    job.catch_up(
        feed.add(
            make_change(1200, "u", "a", happened=0),
            make_change(1801, "u", "a", happened=0),
        )
    )
    assert values(job.clean.read(), "seq") == [(0,), (601,), (1801,)]


def test_buffered_change_is_matched_to_late_create_once(folder, feed):
    job = LateCreateMatcher(folder / "retries", folder / "checkpoint")
    job.catch_up(feed.add(make_change(10, "u", "a"), make_change(11, "d", "impatient")))
    catch_up_with_crash(
        job,
        feed.add(
            make_change(20, "c", "a", happened=10),
            make_change(30, "c", "a", happened=9),
        ),
    )
    job.catch_up(
        feed.add(
            make_change(40, "c", "a", happened=1),
            make_change(612, "c", "impatient", happened=1),
        )
    )
    assert values(job.retries.read(), "seq", "create_seq", "waited_ms") == [
        (10, 30, 20_000)
    ]


@pytest.mark.parametrize("seconds", [10, 600])
def test_late_create_detection_matches_brute_force_search(spark, either_size, seconds):
    rng = random.Random(5)
    rows = [
        (seq, "busy", rng.choice("cud"), seq + rng.randrange(60), timestamp_at(seq))
        for seq in range(700)
    ]
    changes = frame(
        spark,
        "seq bigint, user_id string, op string, event_ms bigint, arrived_at timestamp",
        rows,
    )
    create_times = {seq: event_ms for seq, _, op, event_ms, _ in rows if op == "c"}
    expected = []
    for seq, _, op, event_ms, _ in rows:
        late_creates = [
            create_seq
            for create_seq in create_times
            if seq < create_seq <= seq + seconds and create_times[create_seq] < event_ms
        ]
        if op != "c" and late_creates:
            expected.append((seq, late_creates[0], 1000 * (late_creates[0] - seq)))

    max_wait = timedelta(seconds=seconds)
    assert (
        values(
            ordering.find_first_overtaken_create(
                ordering.find_overtaking_candidates(changes, max_wait), max_wait
            )
        )
        == expected
    )


def test_changes_are_buffered_until_watermark_passes(folder, feed):
    job = EventTimeReorderer(folder / "ordered", folder / "late", folder / "checkpoint")
    job.catch_up(
        feed.add(
            make_change(1, "u", "a", happened=50), make_change(2, "u", "a", happened=59)
        )
    )
    assert values(job.ordered.read()) == []
    catch_up_with_crash(
        job,
        feed.add(
            make_change(61, "u", "a", happened=54),
            make_change(62, "u", "a", happened=53.999),
        ),
    )
    assert values(job.ordered.read(), "release_pos", "seq") == [(1, 1), (2, 61)]
    job.flush()
    assert values(job.ordered.read(), "release_pos", "seq") == [(1, 1), (2, 61), (3, 2)]
    assert values(job.late.read(), "seq") == [(62,)]


def test_lookup_data_is_refreshed_without_restart(folder, feed):
    lookup = Feed(folder / "lookup", USER_LOOKUP_SCHEMA)
    lookup.add((1, "a", "bronze", timestamp_at(0)))
    job = PrefetchEnricher(lookup.read, folder / "enriched", folder / "checkpoint")
    query = job.start(
        feed.add(make_change(1, "u", "a")), {"processingTime": "0 seconds"}
    )
    try:
        query.processAllAvailable()
        lookup.add((2, "a", "gold", timestamp_at(2)))
        feed.add(make_change(3599, "u", "a"), make_change(3600, "u", "a"))
        query.processAllAvailable()
    finally:
        query.stop()
    expected = [(1, "bronze", False), (3599, "bronze", True), (3600, "gold", False)]
    assert values(job.enriched.read(), "seq", "enriched_data", "stale") == expected


def test_replica_is_independent_of_batch_order(spark, folder, feed):
    initial_df = frame(
        spark,
        ENRICHED_USER_SCHEMA,
        [make_user("kept", "stored"), make_user("tied", "stored")],
    )
    job = LastWriteWinsReplica(folder / "replica", folder / "checkpoint", initial_df)
    catch_up_with_crash(
        job, feed.add(make_change(9, "d", "gone"), make_change(8, "u", "new", "Ada"))
    )
    late_changes = [
        make_change(1, "c", "gone"),
        make_change(2, "d", "kept", happened=-101),
        make_change(3, "u", "tied", happened=-100),
    ]
    job.catch_up(feed.add(*late_changes))
    assert values(job.replica.read(), "user_id", "name", "deleted") == [
        ("gone", None, True),
        ("kept", "stored", False),
        ("new", "Ada", False),
        ("tied", "name", False),
    ]


def test_rates_include_late_changes_and_exclude_duplicates(folder, feed):
    job = ChangeRateMonitor(folder / "rates", folder / "checkpoint")
    first_batch = [make_change(1, "c", "a"), make_change(9000, "r", "a")]
    job.catch_up(feed.add(*first_batch))
    catch_up_with_crash(
        job, feed.add(*first_batch, make_change(9001, "d", "a", happened=59))
    )
    early_windows = [(timestamp_at(60 * minute), 1, 0, 1, 0) for minute in range(-4, 1)]
    assert values(job.rates.read()) == early_windows + [
        (timestamp_at(60 * minute), 0, 0, 0, 1) for minute in range(146, 151)
    ]


def test_rates_are_stored_as_partial_counts_in_plain_parquet(spark, folder, feed):
    job = ChangeRateMonitor(folder / "rates", folder / "checkpoint")
    assert values(job.rates.read()) == []
    for seq in (1, 2):
        job.catch_up(feed.add(make_change(seq, "c", "a")))
    raw_df = spark.read.parquet((folder / "rates").path)
    assert values(raw_df, "creates") == [(1,)] * 10
    assert values(job.rates.read(), "creates") == [(2,)] * 5


def test_rate_monitor_rejects_folder_of_another_table_type(folder):
    (folder / "rates" / "other").make_folder()
    with pytest.raises(ValueError, match="another kind of table"):
        ChangeRateMonitor(folder / "rates", folder / "checkpoint")


def test_order_insensitive_jobs_process_out_of_order_change_once(folder, feed):
    rate_monitor = ChangeRateMonitor(folder / "rates", folder / "rates-checkpoint")
    enricher = PrefetchEnricher(
        Feed(folder / "lookup", USER_LOOKUP_SCHEMA).read,
        folder / "enriched",
        folder / "checkpoint",
    )
    for batch_seqs in ([100], [50, 100, 50], [50]):
        stream = feed.add(*(make_change(seq, "u", "a") for seq in batch_seqs))
        rate_monitor.catch_up(stream)
        enricher.catch_up(stream)
    assert values(rate_monitor.rates.read().selectExpr("sum(updates)")) == [(10,)]
    assert values(enricher.enriched.read(), "seq") == [(50,), (100,)]


def test_order_sensitive_job_quarantines_out_of_order_change(folder, feed):
    job = LateCreateMatcher(folder / "retries", folder / "checkpoint")
    job.catch_up(feed.add(make_change(100, "c", "a", happened=1)))
    catch_up_with_crash(
        job, feed.add(make_change(50, "u", "a"), make_change(100, "c", "a", happened=1))
    )
    assert values(job.overtaken.read(), "seq", "reason") == [(50, "overtaken")]


def test_lookup_history_is_read_once_per_hour(folder, feed):
    lookups = [
        Feed(folder / name, USER_LOOKUP_SCHEMA) for name in ("with history", "without")
    ]
    lookups[0].add(
        (1, "a", "bronze", timestamp_at(-9000)), (2, "a", "silver", timestamp_at(-10))
    )
    job = PrefetchEnricher(
        lambda: lookups.pop(0).read(), folder / "enriched", folder / "checkpoint"
    )
    job.catch_up(feed.add(make_change(1, "u", "b")))
    job.catch_up(feed.add(make_change(2, "u", "a")))
    assert values(job.enriched.read(), "seq", "enriched_data") == [
        (1, None),
        (2, "silver"),
    ]


def test_open_bursts_persist_across_restarts(folder, feed):
    job = ChangeBurstMonitor(folder / "bursts", folder / "checkpoint")
    job.catch_up(feed.add(make_change(0, "c", "a")))
    catch_up_with_crash(
        job,
        feed.add(
            make_change(59, "d", "a"),
            make_change(119, "d", "a"),
            make_change(125, "c", "a"),
        ),
    )
    assert values(job.closed.read()) == [
        ("a", timestamp_at(0), timestamp_at(59), 2, True)
    ]
    assert values(job.open_bursts()) == [
        ("a", timestamp_at(119), timestamp_at(125), 2, False)
    ]


def test_alerts_are_not_duplicated(folder):
    def make_attempt(seconds, writer, status):
        return seconds, writer, timestamp_at(seconds), 1, status, 0, 0, 0, 0, 0, 0

    job = CommitAlertMonitor(folder / "alerts", folder / "checkpoint")
    feed = Feed(folder / "feed", SINK_METRICS_SCHEMA)
    job.catch_up(
        feed.add(
            make_attempt(0, "quiet", "SUCCESS"),
            make_attempt(1, "w", "FAILED"),
            make_attempt(180, "w", "FAILED"),
        )
    )
    assert values(job.alerts.read()) == []
    catch_up_with_crash(
        job, feed.add(make_attempt(1, "w", "FAILED"), make_attempt(181, "w", "FAILED"))
    )
    job.catch_up(
        feed.add(
            make_attempt(182, "w", "FAILED"), make_attempt(200, "quiet", "SUCCESS")
        )
    )
    assert values(job.alerts.read()) == [
        (0, "silent", "quiet", timestamp_at(180)),
        (181, "failing", "w", timestamp_at(181)),
    ]


def test_archive_deduplicates_records(folder):
    job = TopicArchive(folder / "archive", folder / "checkpoint")
    topic = Feed(folder / "topic", CHANGE_TOPIC_SCHEMA)
    records = [make_record(1, None), make_record(2, "{}"), make_record(30_000, "{}")]
    job.catch_up(topic.add(records[0], records[2]))
    catch_up_with_crash(job, topic.add(*records, records[1]))
    assert values(job.read().drop("date", "hour")) == records
    assert (folder / "archive" / "date=2025-05-13").names() == ["hour=2"]


@pytest.mark.parametrize("hours_at_once", [2, 1000])
def test_multi_hour_backlog_is_fully_archived(folder, hours_at_once):
    job = TopicArchive(folder / "archive", folder / "checkpoint", hours_at_once)
    topic = Feed(folder / "topic", CHANGE_TOPIC_SCHEMA)
    null_timestamp_record = (*make_record(0, "{}")[:-1], None)
    records = [
        null_timestamp_record,
        *(make_record(offset, "{}") for offset in range(1, 5 * 3600, 1800)),
    ]
    job.catch_up(topic.add(*records[::3]))
    catch_up_with_crash(job, topic.add(*records))
    assert values(job.read().drop("date", "hour")) == records
    assert (folder / "archive" / "date=1970-01-01").names() == ["hour=0"]


def test_each_file_is_ingested_once(folder, tmp_path):
    job = FileIngest(folder / "tables", folder / "checkpoint")
    stream = watch_files(folder / "in")
    # The second line is a synthetic malformed record.
    (tmp_path / "in" / "b.jsonl").write_text(f"{envelope('c', 'a', 'Ada', 1)}\njunk\n")
    catch_up_with_crash(job, stream)
    (tmp_path / "in" / "a.jsonl").write_text(f"\n{envelope('d', 'a', 'Ada', 2)}\n")
    job.catch_up(stream)

    assert values(job.changes.read(), "file_name", "line_no", "op") == [
        ("a.jsonl", 2, "d"),
        ("b.jsonl", 1, "c"),
    ]
    assert values(job.quarantine.read()) == [("a.jsonl", 1, ""), ("b.jsonl", 2, "junk")]
    assert values(job.manifest.read(), "file_name", "lines", "malformed") == [
        ("a.jsonl", 2, 1),
        ("b.jsonl", 2, 1),
    ]
