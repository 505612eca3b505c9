"""Verify the physical plan properties that keep the main jobs efficient on large tables."""

import re

import pytest

from tallyhouse.plans.fraud.features import build_point_in_time_features
from tallyhouse.plans.gold.figures import compute_daily_metrics
from tallyhouse.plans.profiling.profiles import find_bad_amounts, count_by_status
from tallyhouse.plans.silver.payments import clean_payments
from tallyhouse.plans.star.dimensions import customer_dimension
from tallyhouse.plans.star.facts import with_customer_version
from tallyhouse.sources.feeds import CUSTOMERS, TRANSACTIONS
from tallyhouse.sources.scratch import materialize
from tests.rows import iso_timestamp_at, payment, create_silver_df


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def bronze(spark, data_root):
    return TRANSACTIONS.read(spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="module")
def changes(spark, data_root):
    return CUSTOMERS.read(spark, f"{data_root}/sf0.001")


def get_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_daily_metrics_cast_once_and_partially_deduplicate_before_shuffle(
    plan_of, bronze
):
    plan = plan_of(compute_daily_metrics(clean_payments(bronze), "channel"))
    assert plan.count("as decimal(12,2))") == 1
    operator_types = ("WindowGroupLimit", "Exchange", "HashAggregate")
    assert [op for op in get_plan_operators(plan) if op in operator_types] == [
        *("WindowGroupLimit", "Exchange", "WindowGroupLimit"),
        *("HashAggregate", "Exchange", "HashAggregate"),
    ]


def test_profiling_uses_column_pruning_and_predicate_pushdown(plan_of, bronze):
    assert "ReadSchema: struct<status:string>" in plan_of(count_by_status(bronze))
    assert "PushedFilters: [Or(IsNull(amount),StringContains" in plan_of(
        find_bad_amounts(bronze)
    )


def test_customer_dimension_uses_one_shuffle(plan_of, changes):
    assert (
        get_plan_operators(plan_of(customer_dimension(changes))).count("Exchange") == 1
    )


def test_point_in_time_features_share_one_shuffle(plan_of, bronze):
    features_df = build_point_in_time_features(materialize(clean_payments(bronze)))
    assert get_plan_operators(plan_of(features_df)).count("Exchange") == 1


def test_customer_version_lookup_avoids_joins_and_cartesian_products(
    plan_of, bronze, changes
):
    enriched_df = with_customer_version(
        clean_payments(bronze), customer_dimension(changes), ["city"]
    )
    assert not [
        op
        for op in get_plan_operators(plan_of(enriched_df))
        if "Join" in op or "Cartesian" in op
    ]


def test_each_window_adds_fixed_number_of_scans_with_hot_keys(plan_of, spark_at_scale):
    rows = [payment(f"t{i}", event_ts=iso_timestamp_at(seconds=i)) for i in range(80)]
    plan = plan_of(build_point_in_time_features(create_silver_df(spark_at_scale, rows)))
    # One input scan, one carry-over scan for each of three windows, and three scans of expiring values.
    assert get_plan_operators(plan).count("Scan") == 1 + 3 + 3
