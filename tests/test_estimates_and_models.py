"""Check error bounds and held-out accuracy for jobs whose results cannot be expressed in SQL."""

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from tallyhouse.plans.analytics import jobs as analytics
from tallyhouse.plans.analytics.segments import FEATURES
from tallyhouse.plans.fraud import jobs as fraud
from tests.compare import get_expected_result, run_sql
from tests.odd_export import make_tables_with_fraud, write_export

JOBS = (
    fraud.fraud_model,
    fraud.fraud_anomaly_scores,
    fraud.fraud_risk_spread,
    analytics.customer_segments,
    analytics.daily_volume_forecast,
    analytics.approx_active_customers,
    analytics.approx_amount_quantiles,
    analytics.approx_arrival_lag,
)


@pytest.fixture(scope="module", params=["built", "sample"])
def data_dir(request, spark, data_root, tmp_path_factory):
    """Provide weeks of synthetic patterns with edge cases, or a sample with thousands of frauds."""
    if request.param == "sample":
        return f"{data_root}/sf0.1"
    return write_export(tmp_path_factory.mktemp("planted"), make_tables_with_fraud())


@pytest.fixture(scope="module")
def run(spark, data_dir):
    """Yield a getter for job results. Jobs run concurrently, as one alone would leave cores idle."""
    with ThreadPoolExecutor(4) as pool:
        futures = {
            job: pool.submit(lambda j: j(spark, data_dir).toArrow(), job)
            for job in JOBS
        }
        yield lambda job: as_pandas(futures[job].result())


@pytest.fixture(scope="module")
def payments(data_dir):
    return as_pandas(get_expected_result("payments", data_dir))


@pytest.fixture(scope="module")
def successes(payments):
    return payments[payments.status == "SUCCESS"]


@pytest.fixture(scope="module")
def frauds(data_dir):
    return set(run_sql("FROM fraud_truth", data_dir)["transaction_id"].to_pylist())


def as_pandas(table) -> pd.DataFrame:
    return table.to_pandas(date_as_object=False).fillna(
        {"channel": "null", "currency": "null"}
    )


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def average_precision(scores: pd.Series, labels: pd.Series) -> float:
    counts = labels.groupby(-scores).agg(["sum", "size"])
    return (
        counts["sum"] * counts["sum"].cumsum() / counts["size"].cumsum()
    ).sum() / labels.sum()


def assert_quantile_ranks_within(estimates, groups, columns, tolerance):
    sorted_groups = {key: sorted(group) for key, group in groups}
    assert sorted(estimates.index) == sorted(sorted_groups)
    for key, row in estimates.to_dict("index").items():
        sorted_values = sorted_groups[key]
        count = len(sorted_groups[key])
        assert row["n_payments"] == count
        for column, quantile in columns.items():
            min_rank = max(math.floor((quantile - tolerance) * count), 1)
            max_rank = min(math.ceil((quantile + tolerance) * count), count)
            assert (
                sorted_values[min_rank - 1]
                <= row[column]
                <= sorted_values[max_rank - 1]
            )


def test_classifier_detects_fraud_in_held_out_period(run, payments, frauds):
    scored = run(fraud.fraud_model)
    held_out_ids = payments.transaction_id[payments.event_ts >= fraud.TRAINING_CUTOFF]
    assert sorted(scored.transaction_id) == sorted(held_out_ids)
    assert scored.is_fraud.equals(scored.transaction_id.isin(frauds))
    assert scored.fraud_score.between(0, 1).all()
    assert area_under_roc(scored.fraud_score, scored.is_fraud) >= 0.95
    assert average_precision(scored.fraud_score, scored.is_fraud) >= 0.8


def test_anomaly_scores_detect_fraud_without_labels(run, successes, frauds):
    scored = run(fraud.fraud_anomaly_scores)
    assert sorted(scored.transaction_id) == sorted(successes.transaction_id)
    assert np.isfinite(scored.anomaly_score).all()
    assert (
        area_under_roc(scored.anomaly_score, scored.transaction_id.isin(frauds)) >= 0.9
    )
    ranked = scored.sort_values(
        ["anomaly_score", "transaction_id"], ascending=[False, True]
    )
    assert list(ranked.for_review) == [
        50 * rank < len(ranked) for rank in range(len(ranked))
    ]


def test_risk_propagation_matches_numpy_reference(run, successes, data_dir):
    endpoints = [
        f"{node_type} " + successes[f"{node_type}_id"]
        for node_type in ("customer", "merchant")
    ]
    source, nodes = pd.factorize(pd.concat(endpoints))
    target = np.roll(source, len(successes))
    is_alerted = nodes.isin(
        "customer "
        + get_expected_result("fraud_alerts", data_dir).to_pandas().customer_id
    )
    risk = seed_risk = is_alerted / is_alerted.sum()
    for _ in range(10):
        risk = 0.15 * seed_risk + 0.85 * np.bincount(
            target, (risk / np.bincount(source))[source]
        )

    result = run(fraud.fraud_risk_spread)
    risk_by_node = dict(zip(result.node_type + " " + result.node_id, result.risk))
    assert len(result) == len(nodes)
    assert risk_by_node == pytest.approx(dict(zip(nodes, risk)), rel=1e-9)


def test_segments_form_compact_clusters(run, data_dir):
    result = run(analytics.customer_segments)
    customers = get_expected_result("gold_customer_360", data_dir).to_pandas()
    paying_ids = customers.customer_id[
        (customers.currency == "EUR") & (customers.nb_success > 0)
    ]
    assert sorted(result.customer_id) == sorted(paying_ids)
    points = result[list(FEATURES)].apply(
        lambda column: (column - column.mean()) / column.std()
    )
    centroids = points.groupby(result.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(result)), result.segment].sum()
        <= 0.6 * (points**2).sum().sum()
    )


def test_forecast_beats_mean_baseline_on_held_out_days(run, payments):
    result = run(analytics.daily_volume_forecast)
    counts = payments.groupby(["event_date", "channel"]).size()
    keys = zip(result.forecast_date, result.channel)
    assert list(result.actual) == [counts.get(key, 0) for key in keys]
    means = counts.loc["2025-11-10":"2025-12-21"].groupby("channel").sum() / 42
    assert len(result) == 7 * len(means) and (result.forecast >= 0).all()
    naive_error = (result.actual - result.channel.map(means)).abs().sum()
    assert (result.actual - result.forecast).abs().sum() <= 0.7 * naive_error


def test_active_customers_are_estimated_within_five_percent(run, successes):
    result = run(analytics.approx_active_customers).set_index(
        ["grain", "period_start", "channel"]
    )
    for grain, frequency in {"day": "D", "week": "W", "month": "M"}.items():
        period_start = successes.event_date.dt.to_period(frequency).dt.start_time
        exact = successes.groupby([period_start, "channel"]).customer_id.agg(
            ["size", "nunique"]
        )
        estimates = result.loc[grain].sort_index()
        assert estimates.n_payments.to_dict() == exact["size"].to_dict()
        error = abs(estimates.active_customers.to_numpy() - exact["nunique"])
        assert (error <= np.maximum(0.05 * exact["nunique"], 2)).all()


def test_amount_quantiles_are_within_rank_tolerance(run, successes):
    keys = ["merchant_id", "currency"]
    columns = {f"p{p}": p / 100 for p in (25, 50, 75, 95)}
    result = run(analytics.approx_amount_quantiles).set_index(keys)
    assert_quantile_ranks_within(result, successes.groupby(keys).amount, columns, 0.01)


def test_arrival_lag_quantiles_are_within_rank_tolerance(run, payments):
    result = run(analytics.approx_arrival_lag).set_index(["ingest_date", "channel"])
    ingest_date = payments["_ingested_at"].dt.tz_convert(None).dt.floor("D")
    lags = (payments.lag_us // 1_000_000).groupby([ingest_date, payments.channel])
    assert_quantile_ranks_within(
        result, lags, {f"lag_p{p}": p / 100 for p in (50, 95, 99)}, 0.002
    )
    assert result.max_lag.to_dict() == lags.max().to_dict()
