"""Parse commit attempts from writer logs and build sink health reports from their history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from rowtide.functions.log_lines import COMMIT_LINE, PROGRESS_LINE
from rowtide.functions.times import HOUR_US, floor_timestamp, to_micros, millis_between
from rowtide.operators.timeline import Timeline, count, nearest_non_null

FAILED = "status = 'FAILED'"
SUCCEEDED_CONDITION = "status = 'SUCCESS'"
TOTAL_RETRIES_EXPR = "bigint(sql_retries) + commit_retries"


def build_writer_timeline(attempts: DataFrame, size: int | None = None) -> Timeline:
    """Build a deduplicated timeline of each writer's attempts in chronological order."""
    return Timeline.of(
        attempts, ["writer"], ["logged_at", "attempt_id"], drop_copies=True, size=size
    )


def parse_log_attempts(log_lines: DataFrame) -> DataFrame:
    """Parse one attempt per commit line, taking ``apply_ms`` from the immediately preceding progress line, if any.

    Log lines have no ID, so ``attempt_id`` is a hash of the writer, line number and timestamp.
    """
    parsed_lines = log_lines.select(
        "writer",
        "line_no",
        "logged_at",
        COMMIT_LINE.values("line_text").alias("commit"),
        PROGRESS_LINE.values("line_text").alias("progress"),
    )
    return (
        Timeline.of(parsed_lines, ["writer"], ["line_no"], drop_copies=True)
        .look_back(previous=nearest_non_null("struct(progress)"))
        .where("commit IS NOT NULL")
        .with_columns(
            commit=COMMIT_LINE.typed("commit"),
            progress=PROGRESS_LINE.typed("previous.progress"),
        )
        .rows.selectExpr(
            "xxhash64(writer, line_no, logged_at) AS attempt_id",
            "writer",
            "logged_at",
            "commit.run_no",
            "commit.status",
            "commit.records",
            "if(progress.run_no = commit.run_no, progress.apply_ms, NULL) AS apply_ms",
            "commit.commit_ms",
            "commit.total_ms",
            "int(commit.sql_retries) AS sql_retries",
            "int(commit.commit_retries) AS commit_retries",
        )
    )


def merge_attempts(history: DataFrame, logged_attempts: DataFrame) -> DataFrame:
    """Append the logged attempts that are missing from ``history``, flagging them with ``is_new``."""
    join_keys = ["writer", "logged_at", "run_no"]
    existing_df = history.select(*logged_attempts.columns).distinct()
    new_df = logged_attempts.join(
        history.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return existing_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )


def compute_hourly_trends(attempts: DataFrame) -> DataFrame:
    """Aggregate throughput, duration, retries and failures per UTC hour, with a rolling 24-hour failure rate."""
    hourly_stats = (
        attempts.withColumn("retries", F.expr(TOTAL_RETRIES_EXPR))
        .select(
            "attempt_id",
            "logged_at",
            "status",
            "records",
            "total_ms",
            "commit_ms",
            "retries",
        )
        .distinct()
        .groupBy(floor_timestamp("logged_at", HOUR_US).alias("hour_start"))
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr(f"count_if({FAILED}) AS failures"),
            F.expr(f"sum(if({SUCCEEDED_CONDITION}, records, 0)) AS committed_records"),
            F.expr(f"avg(if({SUCCEEDED_CONDITION}, total_ms, NULL)) AS mean_total_ms"),
            F.expr("max(commit_ms) AS max_commit_ms"),
            F.expr("sum(retries) AS retries"),
        )
    )
    # This unpartitioned window processes only one row per hour, regardless of the number of attempts.
    window_24h = f"OVER (ORDER BY unix_micros(hour_start) RANGE BETWEEN {23 * HOUR_US} PRECEDING AND CURRENT ROW)"
    return hourly_stats.selectExpr(
        "*",
        f"sum(failures) {window_24h} / sum(attempts) {window_24h} AS failure_share_24h",
    )


def find_outages(attempts: DataFrame) -> DataFrame:
    """Return each writer's runs of consecutive failures, with their recovery times."""
    # Gaps and islands: a run of failures and its recovery share the same count of preceding non-failed attempts.
    return (
        build_writer_timeline(attempts)
        .look_back(spell=count(f"NOT {FAILED}"))
        .rows.groupBy("writer", "spell")
        .agg(
            F.expr("min(struct(logged_at, attempt_id)) AS first"),
            F.expr(f"count_if({FAILED}) AS failed_attempts"),
            F.expr(f"sum(if({FAILED}, {TOTAL_RETRIES_EXPR}, 0)) AS retries"),
            F.expr(f"max(if({FAILED}, NULL, logged_at)) AS recovered_at"),
        )
        .where("failed_attempts > 0")
        .selectExpr(
            "first.attempt_id AS first_attempt_id",
            "writer",
            "first.logged_at AS started_at",
            "failed_attempts",
            "retries",
            "recovered_at",
        )
        .withColumn("downtime_ms", millis_between("started_at", "recovered_at"))
    )


def find_writer_sessions(attempts: DataFrame) -> DataFrame:
    """Sessionize each writer's attempts by restart and count the missing reports per session.

    A restart is detected wherever ``run_no`` does not increase.
    """
    return (
        build_writer_timeline(attempts)
        .look_back(previous_run=nearest_non_null("run_no"))
        .with_columns(begins=F.expr("(run_no > previous_run) IS NOT TRUE"))
        .look_back(begun=count("begins"))
        .rows.groupBy("writer", F.expr("begun + int(begins) AS life_no"))
        .agg(
            F.expr("min(logged_at) AS started_at"),
            F.expr("max(logged_at) AS ended_at"),
            F.expr("count(*) AS attempts"),
            F.expr("max(run_no) - min(run_no) + 1 - count(*) AS lost_reports"),
            F.expr("max_by(status, run_no) AS last_status"),
        )
    )


def slow_commits(
    attempts: DataFrame, lookback: int = 20, min_samples: int = 5, factor: float = 3
) -> DataFrame:
    """Return successful attempts slower than ``factor`` times the median of their writer's last ``lookback`` ones."""
    windowed = build_writer_timeline(attempts.where(SUCCEEDED_CONDITION)).sliding(
        lookback,
        lambda window: {
            "recent": F.collect_list("total_ms").over(window.rowsBetween(-lookback, -1))
        },
    )
    return (
        windowed.where(f"size(recent) >= {min_samples}")
        .selectExpr(
            "attempt_id",
            "writer",
            "total_ms",
            f"{build_median_sql('recent')} AS usual_ms",
        )
        .where(f"total_ms > {factor} * usual_ms")
    )


def build_median_sql(array: str) -> str:
    """Build a SQL expression for the exact median of an array, or null if it is empty."""
    ordered = f"sort_array({array})"
    return f"(double(get({ordered}, int((size({array}) - 1) div 2))) + get({ordered}, int(size({array}) div 2))) / 2"


def with_alert_state(
    attempts: DataFrame,
    now_us: int,
    failure_threshold: int,
    timeout: timedelta,
    size: int,
) -> DataFrame:
    """Flag each attempt as ``failing`` or ``silent``, and set ``still_matters`` if later alerts depend on it.

    An attempt is failing if it brings a run of consecutive failures to exactly ``failure_threshold``. It is silent
    if more than ``timeout`` elapses before the writer's next attempt or, if there is none, before ``now_us``.
    """
    timeline = build_writer_timeline(attempts, size).look_ahead(
        next_at=nearest_non_null("logged_at"),
        followers=count(),
        recoveries=count(f"NOT {FAILED}"),
    )

    def build_streak_columns(window: WindowSpec) -> dict[str, Column]:
        failed = F.expr(f"int({FAILED})")
        return {
            "recent_failures": F.sum(failed).over(
                window.rowsBetween(1 - failure_threshold, 0)
            ),
            "failure_before": F.lag(failed, failure_threshold, 0).over(window),
        }

    return timeline.sliding(failure_threshold, build_streak_columns).selectExpr(
        *attempts.columns,
        f"recent_failures = {failure_threshold} AND failure_before = 0 AS failing",
        f"coalesce(unix_micros(next_at), {now_us}) - unix_micros(logged_at) > {to_micros(timeout)} AS silent",
        f"followers = 0 AND NOT silent OR {FAILED} AND recoveries = 0 AND followers < {failure_threshold} AS still_matters",
    )
