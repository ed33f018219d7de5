"""Tests that compare estimates with exact results and evaluate models on held-out data."""

import json
import math
import random

import numpy as np
import pandas as pd
import pytest

from rowtide.operators import anomalies, models, sketches
from rowtide.plans import estimating, sql
from rowtide.plans.workspace import Workspace
from rowtide.schemas import SINK_METRICS_SCHEMA
from rowtide.sinks.tables import VersionedTable
from tests.compare import run_sql
from tests.rows import timestamp_at, frame, values

CHANGES_SUBQUERY = f"({sql.load_query('shared/changes')})"
ATTEMPTS_SUBQUERY = f"({sql.load_query('shared/attempts')})"


@pytest.fixture
def large_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(params=["large_dir", "hard_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(query: str, data_dir: str) -> pd.DataFrame:
    return run_sql(query, data_dir).to_pandas()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positives = labels.sum()
    return (scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2) / (
        n_positives * (~labels).sum()
    )


def test_distinct_user_estimates_are_within_five_percent(spark, data_dir):
    changes = run_exact_query(
        f"SELECT user_id, op, arrived_at FROM {CHANGES_SUBQUERY} WHERE op IN ('c', 'u', 'd')",
        data_dir,
    ).dropna()
    period_starts = {
        "hour": changes.arrived_at.dt.tz_convert("UTC").dt.floor("h"),
        "day": changes.arrived_at.dt.tz_convert("UTC").dt.floor("D"),
        "all": pd.Timestamp(0, tz="UTC"),
    }
    periods = pd.concat(
        changes.assign(grain=grain, start=start)
        for grain, start in period_starts.items()
    )
    periods = pd.concat([periods, periods.assign(op="any")])
    exact_counts = periods.groupby(["grain", "start", "op"]).user_id.agg(
        ["size", "nunique"]
    )

    estimates = values(estimating.approx_changed_users(spark, data_dir))
    assert len(estimates) == len(exact_counts)
    for *group_key, count, estimate in estimates:
        exact_count, exact_users = exact_counts.loc[tuple(group_key)]
        assert count == exact_count
        assert abs(estimate - exact_users) <= 0.05 * exact_users


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = f"SELECT epoch_us(arrived_at) // 1000 AS ms, ms - event_ms AS lag FROM {CHANGES_SUBQUERY} WHERE event_ms <> 0"
    changes = run_exact_query(query, data_dir)
    lags_by_hour = {
        hour: np.sort(group.lag)
        for hour, group in changes.groupby(changes.ms // 3_600_000)
    }

    estimates = values(estimating.approx_lag_percentiles(spark, data_dir))
    assert len(estimates) == len(lags_by_hour)
    for hour_start, count, *percentiles, max_lag in estimates:
        lags = lags_by_hour[hour_start.timestamp() // 3600]
        assert (count, max_lag) == (len(lags), lags[-1])
        for quantile, lag in zip((0.5, 0.95, 0.99), percentiles):
            assert (
                np.abs(np.flatnonzero(lags == lag) + 1 - quantile * count).min()
                <= 0.005 * count + 1
            )


def test_finds_hot_users(spark, data_dir):
    users = run_exact_query(
        "SELECT coalesce(after_image, before_image).user_id AS user_id FROM user_changes",
        data_dir,
    )
    counts = users.user_id.value_counts()
    total = counts.sum()
    hot_users = values(estimating.approx_hot_users(spark, data_dir))
    assert set(counts[counts >= 0.005 * total].index) <= {row[0] for row in hot_users}
    for user_id, estimate, reported_total in hot_users:
        assert reported_total == total
        assert abs(estimate - counts[user_id]) <= 0.001 * total


def test_finds_hot_users_among_rare_users_across_partitions(spark):
    user_id_expr = "CASE WHEN id % 200 = 0 THEN 'hot' WHEN id % 400 = 1 THEN 'warm' ELSE string(id) END AS user_id"
    [(user_id, estimate, total)] = values(
        sketches.find_hot_users(
            spark.range(0, 600_000, 1, 12).selectExpr(user_id_expr), 0.004
        )
    )
    assert (user_id, total) == ("hot", 600_000)
    assert abs(estimate - 3000) <= 600


def test_sample_contains_complete_user_histories(spark, folder, data_dir):
    changes = run_exact_query(
        f"SELECT seq, user_id FROM {CHANGES_SUBQUERY} WHERE user_id IS NOT NULL",
        data_dir,
    )
    stored_ids = set(
        run_exact_query("SELECT user_id FROM enriched_user", data_dir).user_id
    )
    sample = values(
        estimating.sample_user_histories(spark, data_dir, folder.path, fraction=0.3)
    )

    sampled_ids = {row[1] for row in sample}
    n_users = changes.user_id.nunique()
    assert abs(len(sampled_ids) - 0.3 * n_users) <= 2 * math.sqrt(n_users)
    assert [row[0] for row in sample] == sorted(
        changes[changes.user_id.isin(sampled_ids)].seq
    )
    assert {row[1] for row in sample if row[3]} == sampled_ids & stored_ids
    assert {
        row[0] for row in values(VersionedTable(folder / "enriched_user").read())
    } == sampled_ids & stored_ids


def test_duration_fit_matches_least_squares(spark, data_dir):
    attempts = run_exact_query(
        f"SELECT * FROM {ATTEMPTS_SUBQUERY} WHERE status = 'SUCCESS'", data_dir
    ).assign(intercept=1.0)
    terms = [
        "intercept",
        *(term for term in models.DURATION_TERMS if attempts[term].nunique() > 1),
    ]
    weights, residual_ss, *_ = np.linalg.lstsq(attempts[terms], attempts.total_ms)
    expected = dict.fromkeys(models.DURATION_TERMS, 0.0) | dict(zip(terms, weights))

    fit = values(estimating.fit_commit_duration(spark, data_dir))
    assert {row[0]: row[1] for row in fit} == pytest.approx(expected, rel=1e-9, abs=0)
    assert all(
        row[2:]
        == (len(attempts), pytest.approx(math.sqrt(residual_ss[0] / len(attempts))))
        for row in fit
    )


def test_duration_fit_handles_collinear_terms(spark):
    rows = [
        (
            n,
            "w",
            timestamp_at(n),
            n,
            "SUCCESS",
            n,
            0,
            0,
            5 + 2 * n + 30 * (n % 3),
            n % 3,
            n % 3,
        )
        for n in range(20)
    ]
    assert (
        values(
            models.commit_duration_fit(frame(spark, SINK_METRICS_SCHEMA, rows)),
            "rmse_ms",
        )[0][0]
        < 1e-9
    )


def test_failure_model_beats_previous_status_baseline(spark, tmp_path, large_dir):
    scores = (
        estimating.predict_commit_failure(spark, large_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    held_out = run_exact_query(
        f"""SELECT attempt_id, lag(status = 'FAILED') OVER (PARTITION BY writer ORDER BY place) AS failed_last
            FROM {ATTEMPTS_SUBQUERY} QUALIFY place > 1 AND logged_at >= max(logged_at) OVER () - INTERVAL 48 HOURS""",
        large_dir,
    )
    joined = scores.merge(held_out)
    assert len(joined) == len(scores) == len(held_out)
    assert joined.failure_score.between(0, 1).all()
    assert (
        compute_roc_auc(joined.failed, joined.failure_score)
        > compute_roc_auc(joined.failed, joined.failed_last) + 0.05
    )

    saved_model = models.LinearModel(
        **json.loads((tmp_path / "failure_models" / "000000.json").read_text())
    )
    features_df = models.with_failure_features(
        Workspace(spark, large_dir).table("sink_metrics")
    )
    rescored = values(features_df.select("attempt_id", saved_model.probability()))
    assert set(rescored) >= set(zip(joined.attempt_id, joined.failure_score))


def test_failure_features_do_not_leak_current_attempt(spark):
    successes = [
        (n, "w", timestamp_at(n), n, "SUCCESS", 1, 5, 5, 10, 0, 0) for n in range(9)
    ]
    failures = [
        (n, "w", timestamp_at(n), n, "FAILED", 1, 5, 900, 905, 5, 5) for n in (9, 10)
    ]
    attempts_df = frame(spark, SINK_METRICS_SCHEMA, successes + failures)
    features = values(
        models.with_failure_features(attempts_df),
        "attempt_id",
        *models.FAILURE_FEATURES,
    )
    assert [row[0] for row in features if any(row[1:])] == [10]


@pytest.mark.parametrize(
    ("scale", "share_of_baseline"), [("sf0.01", 1), ("sf0.1", 0.5)]
)
def test_forecast_beats_overall_mean_baseline(
    spark, data_root, scale, share_of_baseline
):
    query = f"SELECT date_trunc('hour', logged_at) AS hour_start, records FROM {ATTEMPTS_SUBQUERY} WHERE status = 'SUCCESS'"
    attempts = run_exact_query(query, str(data_root / scale))
    is_train = attempts.hour_start <= attempts.hour_start.max() - pd.Timedelta(hours=24)

    _, actual, forecast = map(
        np.array,
        zip(*values(estimating.forecast_batch_size(spark, str(data_root / scale)))),
    )
    assert actual == pytest.approx(
        attempts[~is_train].groupby("hour_start").records.mean().to_numpy()
    )
    baseline = attempts[is_train].records.mean()
    assert (
        np.abs(forecast - actual).mean()
        < share_of_baseline * np.abs(baseline - actual).mean()
    )


def test_flags_onset_of_invalid_changes(spark, large_dir):
    flagged = values(
        estimating.detect_feed_anomalies(spark, large_dir).where("flagged"),
        "signal",
        "started_at",
    )
    onsets = [started_at for signal, started_at in flagged if signal == "errors"]
    assert abs((onsets[0] - timestamp_at(2 * 3600)).total_seconds()) <= 600
    assert len(flagged) <= 10


def test_flags_spike_and_level_shift_but_not_daily_seasonality(spark):
    rng, rows = random.Random(11), []
    for batch in range(700):
        size = rng.binomialvariate(
            10_000, 0.1 + 0.05 * math.sin(math.tau * batch / 1440)
        )
        rates = {
            "creates": 0.1,
            "updates": 0.5,
            "deletes": 0.4 if batch == 200 else 0.05,
            "errors": 0.01,
        }
        rates["late"] = 0.1 if batch >= 450 else 0.02
        rows.append(
            (
                batch,
                size,
                *(
                    rng.binomialvariate(size, rates[name])
                    for name in anomalies.MONITORED_CONDITIONS
                ),
            )
        )
    schema = ", ".join(
        f"{column} bigint"
        for column in ("batch_id", "changes", *anomalies.MONITORED_CONDITIONS)
    )
    result_df = anomalies.flag_shifts(frame(spark, schema, rows))
    assert values(result_df.where("flagged"), "batch_id", "signal") == [
        (200, "deletes"),
        (450, "late"),
    ]
    assert values(result_df.where("NOT judged"), "batch_id", "flagged") == [
        (batch, None) for batch in range(30)
    ]
