"""Test sketch estimates against exact results and evaluate models on held-out data."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.building import (
    at,
    append_input_file,
    create_df,
    records,
    collect_sorted_rows,
)
from tests.comparing import run_sql
from txnflow import Store
from txnflow.jobs import training
from txnflow.models import ranking, request_failures, request_volume, segments
from txnflow.operators.sketches import find_hot_accounts
from txnflow.plans import accounts, requests
from txnflow.plans.fraud import anomaly_score_quality
from txnflow.plans.sql_parts import MONEY_EVENTS, utc_day
from txnflow.sources.catalog import (
    PAYMENTS,
    PAYMENTS_TOPIC,
    REQUEST_EVENTS,
    TOPIC_RECORDS,
    TRANSFERS,
    TRANSFERS_TOPIC,
)
from txnflow.streaming.spending import ANOMALY_SCORES, score_anomalies


@pytest.fixture(params=["odd", "large"])
def data(request, odd_data, samples) -> str:
    return str(odd_data if request.param == "odd" else samples / "sf0.1")


def exact(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def assert_quantiles(values: list, estimates: dict[float, float], error: float) -> None:
    for quantile, estimate in estimates.items():
        ranks = 1 + np.flatnonzero(np.sort(values) == estimate)
        assert np.abs(ranks - quantile * len(values)).min() <= error * len(values) + 1


def area_under_roc(scores: pd.Series, failed: pd.Series) -> float:
    return (scores.rank()[failed].mean() - (failed.sum() + 1) / 2) / (~failed).sum()


def test_latency_percentiles(spark, data):
    sql = f"""SELECT endpoint, {utc_day("ts")}, list(latency_ms) FROM request_events
              WHERE endpoint IS NOT NULL AND latency_ms IS NOT NULL GROUP BY ALL ORDER BY 1, 2"""
    estimated = collect_sorted_rows(requests.latency_percentiles_approx(spark, data))
    for (*group, sample_count, p50, p95, p99), (*expected_group, values) in zip(
        estimated, exact(sql, data), strict=True
    ):
        assert (group, sample_count) == (expected_group, len(values))
        assert_quantiles(values, {0.5: p50, 0.95: p95, 0.99: p99}, error=0.005)


def test_amount_quantiles(spark, data):
    sql = """SELECT coalesce(currency, 'unknown'), list(amount) FROM payments
             WHERE isfinite(amount) AND amount > 0 GROUP BY 1 ORDER BY 1"""
    estimated = collect_sorted_rows(accounts.amount_quantiles_approx(spark, data))
    for (currency, sample_count, p95, p99), (expected_currency, values) in zip(
        estimated, exact(sql, data), strict=True
    ):
        assert (currency, sample_count) == (expected_currency, len(values))
        assert_quantiles(values, {0.95: p95, 0.99: p99}, error=0.001)


def test_active_accounts(spark, data):
    sql = f"""SELECT {utc_day("created_at")}, list(account) FROM {MONEY_EVENTS}
              WHERE account IS NOT NULL AND created_at IS NOT NULL GROUP BY 1"""
    accounts_by_day = dict(exact(sql, data))
    estimated = collect_sorted_rows(accounts.active_accounts_approx(spark, data))
    assert {day: count for day, count, _, _ in estimated} == {
        day: len(ids) for day, ids in accounts_by_day.items()
    }
    for day, _, daily_active, weekly_active in estimated:
        weekly_ids = {
            account
            for event_day, ids in accounts_by_day.items()
            if 0 <= (day - event_day).days < 7
            for account in ids
        }
        assert (daily_active, weekly_active) == pytest.approx(
            (len(set(accounts_by_day[day])), len(weekly_ids)), rel=0.05, abs=2
        )


def test_hot_accounts(spark, data):
    counts = dict(
        exact(
            f"SELECT account, count(*) FROM {MONEY_EVENTS} WHERE account IS NOT NULL GROUP BY 1",
            data,
        )
    )
    total = sum(counts.values())
    estimated = collect_sorted_rows(accounts.hot_accounts_approx(spark, data))
    assert {account for account, _, _ in estimated} >= {
        name for name, count in counts.items() if count >= 0.005 * total
    }
    for account, estimate, total_events in estimated:
        assert total_events == total
        assert counts[account] >= 0.004 * total
        assert abs(estimate - counts[account]) <= 0.001 * total


def test_hot_accounts_with_high_cardinality_and_many_partitions(spark):
    account_sql = "CASE WHEN id < 100000 THEN '' WHEN id < 101500 THEN 'hot' WHEN id < 102690 THEN 'warm' ELSE id || '' END"
    events_df = spark.range(0, 300_000, numPartitions=300).selectExpr(
        f"{account_sql} AS account"
    )
    estimated = dict(
        collect_sorted_rows(find_hot_accounts(events_df), "account", "estimated_events")
    )
    assert estimated == pytest.approx({"": 100_000, "hot": 1_500}, abs=300)
    assert find_hot_accounts(events_df.limit(0)).isEmpty()


def test_segments_are_compact_and_numbered_by_amount(spark, data):
    result = accounts.account_segments(spark, data).toPandas()
    features = result[list(segments.FEATURES)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(result.segment).mean()
    squared_distances = (
        (standardized.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids.mean_log_amount.is_monotonic_increasing
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.98
    assert (
        squared_distances[result.index, result.segment].sum()
        <= 0.5 * (standardized**2).to_numpy().sum()
    )


def test_four_distinct_accounts_get_separate_segments_despite_similar_features(spark):
    features_df = create_df(
        spark,
        "log_count double, mean_log_amount double",
        [(1.0, y) for y in (0.0, 0.001, 0.002, 9.0)],
    )
    assigned_df = segments.assign_segments(
        features_df, segments.fit_segments(features_df.repartition(3))
    )
    assert collect_sorted_rows(assigned_df, "mean_log_amount", "segment") == [
        (0.0, 0),
        (0.001, 1),
        (0.002, 2),
        (9.0, 3),
    ]


def test_failure_model_outperforms_latency_and_constant_rate_baselines(
    spark, samples, output
):
    training.train_failure_model(Store(spark, str(samples / "sf0.01")), output)
    events = pd.read_parquet(samples / "sf0.01" / "request_events.parquet")
    events = events.dropna(subset=["endpoint", "status_code", "latency_ms"])
    is_held_out = events.ts >= events.ts.max().floor("D") - pd.Timedelta(days=2)
    scored = (
        output.read(training.FAILURE_SCORES)
        .toPandas()
        .merge(events[is_held_out], how="outer", on="doc_id")
    )
    assert (scored.failed == (scored.status_code >= 500)).all()

    auc = area_under_roc(scored.probability, scored.failed)
    brier_score = ((scored.probability - scored.failed) ** 2).mean()
    baseline_brier_score = (
        ((events[~is_held_out].status_code >= 500).mean() - scored.failed) ** 2
    ).mean()
    assert auc > area_under_roc(scored.latency_ms, scored.failed)
    assert brier_score < baseline_brier_score
    reported = collect_sorted_rows(output.read(training.FAILURE_MODEL_QUALITY))
    assert reported == [
        pytest.approx((len(scored), auc, brier_score, baseline_brier_score), rel=1e-3)
    ]


def test_failure_model_ignores_held_out_labels_and_handles_unseen_endpoints(spark):
    def predict_probabilities(held_out_status: int) -> list[tuple]:
        train_rows = [
            (
                n,
                at(),
                "/a",
                500 if n % 7 > 3 else 200,
                10 * (n % 7) + n % 40,
                None,
                None,
                None,
            )
            for n in range(200)
        ]
        held_out_rows = [
            (-n, at(days=3), f"/{'a' * n}", held_out_status, 2 - n, None, None, None)
            for n in (1, 2, 3)
        ]
        train_df, held_out_df = request_failures.split_by_day(
            create_df(spark, REQUEST_EVENTS, train_rows + held_out_rows)
        )
        scored_df = request_failures.score_failures(
            held_out_df, request_failures.fit_failure_model(train_df)
        )
        return collect_sorted_rows(scored_df, "doc_id", "probability")

    scores = predict_probabilities(200)
    assert scores == predict_probabilities(503)
    assert [0 < probability < 1 for _, probability in scores] == [True] * 3


def test_forecast_outperforms_mean_baseline(spark, samples, output):
    training.forecast_volume(Store(spark, str(samples / "sf0.01")), output)
    timestamps = pd.read_parquet(samples / "sf0.01" / "request_events.parquet").ts
    target_day = timestamps.max().floor("D") - pd.Timedelta(days=1)
    actual = np.bincount(
        timestamps[timestamps.dt.floor("D") == target_day].dt.hour, minlength=24
    )
    baseline = (timestamps < target_day).sum() / (
        24 * (target_day - timestamps.min().floor("D")).days
    )

    hours, counts, forecast = zip(
        *collect_sorted_rows(
            output.read(training.FORECAST), "hour_start", "actual", "forecast"
        )
    )
    assert list(hours) == list(pd.date_range(target_day, periods=24, freq="h"))
    assert list(counts) == list(actual)
    mean_absolute_errors = (
        np.abs(forecast - actual).mean(),
        np.abs(baseline - actual).mean(),
    )
    assert mean_absolute_errors[0] < mean_absolute_errors[1]
    assert collect_sorted_rows(output.read(training.FORECAST_QUALITY)) == [
        pytest.approx(mean_absolute_errors)
    ]


def test_forecast_excludes_target_day_from_training(spark):
    history = [
        {"ts": at(3600 * hour, days=day)} for day in range(-3, 0) for hour in (1, 1, 5)
    ]
    events_df = create_df(
        spark, REQUEST_EVENTS, [*history, *[{"ts": at(7200)}] * 50, {"ts": at(days=1)}]
    )
    forecast_df = request_volume.forecast_last_day(
        request_volume.hourly_counts(events_df)
    )
    assert collect_sorted_rows(
        forecast_df.where("forecast > 0").select("hour_start", F.round("forecast", 9))
    ) == [
        (at(3600), 2.0),
        (at(5 * 3600), 1.0),
    ]


def test_anomaly_scores_flag_outliers_per_account(source, output):
    rng = random.Random(11)
    typical_amounts = {f"acc{i}": 10.0 ** (i % 4) for i in range(20)}

    def sample_amount(account: str) -> float:
        return typical_amounts[account] * math.exp(rng.gauss(0, 0.4))

    def make_record(
        offset: int, key: str, account: str, amount: float, currency: str = "EUR"
    ) -> tuple:
        payload = (
            f'{{"amount":{amount},"currency":"{currency}","accountId":"{account}"}}'
        )
        return PAYMENTS_TOPIC, 0, offset, key, payload, at(40_000, days=1)

    history = [
        (f"{name}-{n}", None, sample_amount(name), "EUR", name, None, at(40_000))
        for name in typical_amounts
        for n in range(80)
    ]
    append_input_file(
        source,
        PAYMENTS,
        [
            *history,
            {"id": "odd"},
            {"id": "nan", "amount": math.nan, "account_id": "acc0"},
        ],
    )
    append_input_file(source, TRANSFERS, [])
    held_out = [
        make_record(offset, "usual", name, sample_amount(name))
        for offset, name in enumerate([*typical_amounts] * 10)
    ]
    append_input_file(source, TOPIC_RECORDS, held_out)
    score_anomalies(source, output)
    outliers = [
        make_record(1000 + n, "unusual", name, 50 * typical_amounts[name])
        for n, name in enumerate(typical_amounts)
    ]
    cold_start_records = [
        make_record(2000, "new currency", "acc0", 1, "JPY"),
        make_record(2001, "new account", "?", 30),
    ]
    append_input_file(
        source, TOPIC_RECORDS, [*held_out[:5], *outliers, *cold_start_records]
    )
    score_anomalies(source, output)

    scores_df = output.read(ANOMALY_SCORES)
    assert collect_sorted_rows(
        scores_df.groupBy("record_key", "suspicious").count()
    ) == [
        ("new account", False, 1),
        ("new currency", False, 1),
        ("unusual", True, 20),
        ("usual", False, 200),
    ]
    assert collect_sorted_rows(
        scores_df.where("counterpart_surprise > 0"), "record_key"
    ) == [("new currency",)]


def test_late_published_event_is_excluded_from_its_own_baseline(source, output):
    history = [(f"p{i}", None, 10.0, "EUR", "a", None, at()) for i in range(9)]
    append_input_file(
        source, PAYMENTS, [*history, ("k0", None, 10.0, "JPY", "a", None, at(days=-30))]
    )
    append_input_file(source, TRANSFERS, [])
    append_input_file(
        source,
        TOPIC_RECORDS,
        records(PAYMENTS_TOPIC, ['{"amount":10,"currency":"JPY","accountId":"a"}']),
    )
    score_anomalies(source, output)
    scored = collect_sorted_rows(
        output.read(ANOMALY_SCORES), "history_events", "counterpart_surprise"
    )
    assert scored == [(9, pytest.approx(math.log(10 / 2)))]


def test_account_baselines_are_built_when_every_stored_event_is_also_published(
    source, output
):
    amounts = [*(11 + i / 100 for i in range(100)), 9e6]
    append_input_file(
        source,
        PAYMENTS,
        [
            (f"k{n}", None, amount, "EUR", "a", None, at(n))
            for n, amount in enumerate(amounts)
        ],
    )
    append_input_file(source, TRANSFERS, [])
    values = [
        f'{{"amount":{amount},"currency":"EUR","accountId":"a"}}'
        for amount in [*amounts, -1]
    ]
    append_input_file(
        source,
        TOPIC_RECORDS,
        [*records(PAYMENTS_TOPIC, values), *records(TRANSFERS_TOPIC, ['{"amount":5}'])],
    )
    score_anomalies(source, output)
    flagged_or_unscored_df = output.read(ANOMALY_SCORES).where(
        "suspicious IS NOT false"
    )
    assert collect_sorted_rows(
        flagged_or_unscored_df, "kind", "record_key", "history_events", "suspicious"
    ) == [
        ("payment", "k100", 100, True),
        ("payment", "k101", 101, None),
        ("transfer", "k0", 0, None),
    ]


def test_anomaly_scores_rank_labelled_fraud_above_other_events(spark, samples):
    assert (
        anomaly_score_quality(spark, str(samples / "sf0.1")).first().area_under_roc
        > 0.7
    )


def test_roc_auc_is_exact_for_tiny_probabilities(spark):
    scored_df = spark.range(1000).selectExpr(
        "(id div 2) * 1e-12 AS probability", "id IN (999, 990, 400) AS failed"
    )
    auc = (
        ranking.count_labels_by_score(scored_df, "probability", "failed")
        .agg(ranking.area_under_roc())
        .first()[0]
    )
    scored_pdf = scored_df.toPandas()
    assert auc == pytest.approx(
        area_under_roc(scored_pdf.probability, scored_pdf.failed), rel=1e-12
    )
