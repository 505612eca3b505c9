from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.plans.analytics import accounts, revenue, segments
from tallyhouse.plans.analytics.forecast import DateRange, forecast_volume
from tallyhouse.plans.star.dimensions import customer_dimension
from tallyhouse.sources.feeds import CUSTOMERS
from tests.rows import timestamp_at, customer_change, create_df, values


def december_date(day: int) -> date:
    return date(2025, 12, day)


def test_midnight_change_takes_effect_on_same_date(spark):
    changes = [
        customer_change(1, changed_at="2020-01-01"),
        customer_change(2, changed_at="2025-12-02", city=None),
        customer_change(3, "DELETE", changed_at="2025-12-03 23:59:59"),
        customer_change(4, changed_at="2025-12-04 08:00:00"),
    ]
    customers_df = customer_dimension(create_df(spark, CUSTOMERS, changes))
    snapshots_df = accounts.count_daily_open_accounts(
        customers_df, december_date(1), december_date(4)
    )
    assert values(snapshots_df, "snapshot_date", "city", "n_customers") == [
        (december_date(1), "Lyon", 1),
        (december_date(2), None, 1),
        (december_date(4), "Lyon", 1),
    ]


def test_spike_requires_failure_rate_above_twice_seven_calendar_day_baseline(spark):
    schema = "merchant_id string, event_date date, nb_failed long, nb_transactions long"
    cases = {"double": (8, 4), "spike": (8, 5), "no baseline": (9, 5)}
    rows = [(name, december_date(1), 2, 10) for name in cases]
    rows += [
        (name, december_date(day), failed_count, 10)
        for name, (day, failed_count) in cases.items()
    ]
    daily_df = create_df(
        spark, f"{schema}, currency string, revenue decimal(22,2)", rows
    )
    assert values(
        revenue.compare_to_baseline(daily_df).filter("failure_spike"), "merchant_id"
    ) == ["spike"]


def test_market_share_denominator_includes_merchants_outside_top_n(spark):
    schema = "merchant_id string, revenue decimal(22,2), category int, currency int"
    rows = [("c", Decimal(4)), ("b", Decimal(2)), ("a", Decimal(2)), ("d", None)]
    top_merchants_df = revenue.rank_top_merchants(
        create_df(spark, f"{schema}, merchant_name string", rows), top=2
    )
    shares = values(
        top_merchants_df,
        "merchant_rank",
        "merchant_id",
        "market_share",
        "cumulative_share",
    )
    assert shares == [(1, "c", 0.5, 0.5), (2, "a", 0.25, 0.75)]


def test_forecast_follows_weekly_seasonality_without_data_leakage(spark):
    daily_counts = {day: 3 for day in (0, 7, 14)} | {21: 500, 22: 9}
    rows = [
        (None, timestamp_at(days=day))
        for day, count in daily_counts.items()
        for _ in range(count)
    ]
    payments_df = create_df(
        spark,
        "channel string, event_ts timestamp",
        [*rows, ("new", timestamp_at(days=21))],
    )
    training_range = DateRange(december_date(1), december_date(21))
    horizon = DateRange(december_date(22), december_date(23))
    assert values(forecast_volume(payments_df, training_range, horizon)) == [
        (december_date(22), None, 500, pytest.approx(3)),
        (december_date(23), None, 9, 0),
    ]


@pytest.mark.parametrize("kinds", [0, 1, 2])
def test_distinct_feature_vectors_get_own_segment_when_fewer_than_k(spark, kinds):
    rows = [(float(i), 1.5, 0.0) for i in range(kinds)] * 3
    customers_df = create_df(
        spark, ", ".join(f"{name} double" for name in segments.FEATURES), rows
    )
    segmented_df = segments.assign_segments(
        customers_df, segments.fit_segmentation_model(customers_df)
    )
    assert values(segmented_df.distinct(), "segment") == list(range(kinds))
