"""Approximate change feed statistics from mergeable sketches, and deterministic sampling."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.rules import IS_KNOWN_OP
from rowtide.functions.times import DAY_US, HOUR_US, floor_timestamp

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
# Pre-aggregate per-partition sketches into this many groups so that no single task merges them all.
_MERGE_GROUPS = 256


def build_hourly_user_sketches(changes: DataFrame) -> DataFrame:
    """Return the exact change count and a HyperLogLog sketch of users per UTC arrival hour and op."""
    # Hash IDs first to reduce shuffle size, and because the sketch would ignore an empty ID.
    return (
        changes.where(IS_KNOWN_OP)
        .select(
            "seq",
            "op",
            floor_timestamp("arrived_at", HOUR_US).alias("hour_start"),
            F.xxhash64("user_id").alias("user"),
        )
        .distinct()
        .groupBy("hour_start", "op")
        .agg(
            F.count("*").alias("changes"),
            F.hll_sketch_agg("user", _HLL_LG_CONFIG_K).alias("users"),
        )
    )


def roll_up_user_sketches(hourly_sketches: DataFrame) -> DataFrame:
    """Roll up sketches into hourly, daily and overall change counts and distinct users, per op and for 'any'."""
    periods = {
        "hour": F.col("hour_start"),
        "day": floor_timestamp("hour_start", DAY_US),
        "all": F.expr("timestamp_micros(0)"),
    }
    grains = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in periods.items()
    )
    return (
        hourly_sketches.select("op", "changes", "users", F.inline(F.array(*grains)))
        .withColumn("op", F.expr("explode(array(op, 'any'))"))
        .groupBy("grain", "period_start", "op")
        .agg(
            F.expr("sum(changes) AS changes"),
            F.expr("hll_sketch_estimate(hll_union_agg(users)) AS users_estimate"),
        )
    )


def compute_lag_percentiles(changes: DataFrame) -> DataFrame:
    """Compute arrival lag percentiles per UTC arrival hour, for changes that have an event time."""
    lag = F.expr("unix_millis(arrived_at) - event_ms AS lag_ms")
    return (
        changes.where("event_ms <> 0")
        .select("seq", floor_timestamp("arrived_at", HOUR_US).alias("hour_start"), lag)
        .distinct()
        .groupBy("hour_start")
        .agg(
            F.expr("count(*) AS changes"),
            F.expr(
                f"approx_percentile(lag_ms, array(0.5, 0.95, 0.99), {_PERCENTILE_ACCURACY}) AS lags"
            ),
            F.expr("max(lag_ms) AS max_lag_ms"),
        )
        .selectExpr(
            "hour_start",
            "changes",
            "lags[0] AS p50_ms",
            "lags[1] AS p95_ms",
            "lags[2] AS p99_ms",
            "max_lag_ms",
        )
    )


def find_hot_users(changes: DataFrame, min_share: float) -> DataFrame:
    """Find users with roughly ``min_share`` of all rows or more, in one pass that shuffles only top-k sketches.

    The estimation error is less than ``min_share / 4`` of the total row count.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = 8 * top_k
    return (
        changes.select(
            "user_id", F.expr(f"spark_partition_id() % {_MERGE_GROUPS} AS part")
        )
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k_accumulate(user_id, {max_tracked}) AS sketch"),
            F.expr("count(*) AS changes"),
        )
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.expr("sum(changes) AS total_changes"),
        )
        .withColumn("users", F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        .selectExpr("inline(users) AS (user_id, changes_estimate)", "total_changes")
        .where(f"changes_estimate >= {min_share} * total_changes")
    )


def is_sampled(fraction: float, seed: int = 0) -> Column:
    """Return a deterministic sampling predicate that depends only on ``user_id`` and the seed."""
    return F.expr(
        f"shiftrightunsigned(xxhash64(user_id, {seed}L), 11) < {int(fraction * 2**53)}L"
    )
