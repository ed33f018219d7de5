"""Tests that skew-aware windows and joins match the standard ones while splitting hot keys into bounded slices."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rowtide.operators.skew import find_hot_keys, salted_join
from rowtide.operators.timeline import (
    Timeline,
    count,
    greatest,
    least,
    nearest_non_null,
)
from rowtide.session import HOT_KEY_ROWS, configured
from tests.rows import frame, values

SCHEMA = "key string, at bigint, value bigint"


@pytest.fixture(scope="module")
def entries():
    """Return distinct rows skewed toward one hot key and the null key, with long runs of null values."""
    rng = random.Random(7)
    keys = ["hot"] * 5 + [None] * 3 + list("abcdefg")
    return [
        (rng.choice(keys), position, rng.choice([None] * 12 + [1, 5, -3]))
        for position in range(-100, 200)
    ]


@pytest.mark.parametrize("copies", [10, 200])
def test_window_aggregates_match_python_reference(spark, either_size, entries, copies):
    df = frame(spark, SCHEMA, entries + entries[:10] + entries[150:151] * copies)
    result = (
        Timeline.of(df, ["key"], ["at"], drop_copies=True)
        .look_back(last=nearest_non_null("value"), high=greatest("value"))
        .look_both_ways(
            back={"before": count()},
            ahead={"next": nearest_non_null("value"), "low": least("value")},
        )
        .over_key(given=count("value IS NOT NULL"))
    )

    expected = []
    for key, position, value in entries:
        preceding = [row[2] for row in entries if row[0] == key and row[1] < position]
        following_non_null = [
            row[2]
            for row in entries
            if row[0] == key and row[1] > position and row[2] is not None
        ]
        preceding_non_null = [number for number in preceding if number is not None]
        previous_value = (preceding_non_null or [None])[-1]
        next_value = (following_non_null or [None])[0]
        non_null_count = (
            len(preceding_non_null) + len(following_non_null) + (value is not None)
        )
        preceding_max = max(preceding_non_null, default=None)
        following_min = min(following_non_null, default=None)
        expected.append(
            (
                key,
                position,
                value,
                previous_value,
                preceding_max,
                len(preceding),
                next_value,
                following_min,
                non_null_count,
            )
        )
    assert Counter(values(result.rows)) == Counter(expected)


def test_window_aggregate_can_reference_earlier_aggregate(spark, either_size):
    df = frame(
        spark, SCHEMA, [("k", position, position // 7) for position in range(60)]
    )
    timeline = (
        Timeline.of(df, ["key"], ["at"])
        .look_back(last=nearest_non_null("value"))
        .look_back(steps=count("value > last"))
    )
    assert values(timeline.rows, "at", "steps") == [
        (position, max(position - 1, 0) // 7) for position in range(60)
    ]


def test_sliding_windows_span_slice_boundaries(spark, either_size):
    df = frame(
        spark,
        SCHEMA,
        [("k", position, position) for position in range(60)] + [("other", 0, 9)],
    )
    sums_df = Timeline.of(df, ["key"], ["at"]).sliding(
        8, lambda w: {"sum": F.sum("value").over(w.rowsBetween(-8, 0))}
    )
    expected = [
        ("k", position, sum(range(max(position - 8, 0), position + 1)))
        for position in range(60)
    ] + [("other", 0, 9)]
    assert values(sums_df, "key", "at", "sum") == expected


def test_slice_size_is_bounded_under_key_skew(spark):
    df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 5000)) AS key", "id * id AS at"
    )
    with configured(spark, {HOT_KEY_ROWS.key: "1000"}):
        timeline = Timeline.of(df, ["key"], ["at"])
    max_slice_rows = (
        timeline.frame.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
    )
    assert max_slice_rows < 300_000 / 15


def test_split_point_count_does_not_grow_with_row_count(spark):
    num_tasks = max(8, spark.sparkContext.defaultParallelism)
    with configured(spark, {HOT_KEY_ROWS.key: "100"}):
        for row_count in (100_000, 3_000_000):
            hot_keys = find_hot_keys(
                spark.range(row_count).selectExpr("'hot' AS key", "id"), ["key"], ["id"]
            )
            assert 2 * num_tasks < hot_keys.most_cuts < 6 * num_tasks


def test_timeline_is_not_sliced_without_hot_keys(spark):
    df = spark.range(50_000).selectExpr("id % 10000 AS key", "id AS at")
    with configured(spark, {HOT_KEY_ROWS.key: "1000"}):
        assert not Timeline.of(df, ["key"], ["at"]).sliced


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, entries, how):
    df = frame(spark, SCHEMA, entries)
    lookup_df = frame(
        spark,
        "key string, label string",
        [("hot", "H"), ("a", "A"), ("unused", "U"), (None, "N")],
    )
    assert values(salted_join(df, lookup_df, "key", ["at"], how)) == values(
        df.join(lookup_df, "key", how)
    )
