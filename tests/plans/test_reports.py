"""Report and profiling tests with hand-calculated expected values. Malformed lines are synthetic."""

from datetime import date

from tallyhouse.plans.analytics import accounts, revenue
from tallyhouse.plans.profiling import jobs, profiles
from tallyhouse.plans.quality.changes import count_change_outcomes
from tallyhouse.plans.quality.repair import get_rescued_lines
from tallyhouse.plans.silver.merchants import classify_merge_actions
from tallyhouse.plans.star.dimensions import customer_dimension, merchant_dimension
from tallyhouse.sources.feeds import CUSTOMERS, MERCHANTS, TRANSACTIONS
from tests.odd_export import write_export
from tests.rows import (
    timestamp_at,
    customer_change,
    create_df,
    iso_timestamp_at,
    merchant,
    payment,
    create_silver_df,
    values,
)


def test_payment_is_one_day_late_at_exactly_24_hours(spark):
    delays = [-1, 23.99, 24, 72]
    rows = [
        payment(str(hours), _ingested_at=timestamp_at(hours=hours)) for hours in delays
    ]
    report = revenue.summarize_late_arrivals(create_silver_df(spark, rows))
    assert values(report, "days_late", "revenue", "share_known") == [
        (0, 20, 0.5),
        (1, 10, 0.75),
        (3, 10, 1.0),
    ]


def test_revenue_is_attributed_to_customer_city_at_event_time(spark):
    cdc_df = create_df(
        spark, CUSTOMERS, [customer_change(1), customer_change(6, city="Dakar")]
    )
    rows = [
        payment(str(hour), amount=str(hour), event_ts=iso_timestamp_at(hours=hour - 12))
        for hour in (5, 6)
    ]
    rows.append(payment("stranger", customer_id="bob", merchant_id="stall"))
    merchants = merchant_dimension(create_df(spark, MERCHANTS, [merchant()]))
    report = revenue.aggregate_monthly_by_segment(
        create_silver_df(spark, rows), customer_dimension(cdc_df), merchants
    )
    assert values(report, "customer_city", "category", "revenue") == [
        (None, None, 10),
        ("Dakar", "FOOD", 6),
        ("Lyon", "FOOD", 5),
    ]


def test_transitions_exclude_account_reopening_in_another_city(spark):
    cdc_rows = [
        customer_change(1),
        customer_change(2, city=None),
        customer_change(3, "DELETE"),
        customer_change(4, city="Dakar"),
    ]
    transitions = accounts.count_monthly_transitions(
        customer_dimension(create_df(spark, CUSTOMERS, cdc_rows))
    )
    assert values(transitions) == [(date(2025, 12, 1), "city", "Lyon", None, 1, 1)]


def test_retention_counts_distinct_paying_customers_per_week(spark):
    cdc_df = create_df(
        spark, CUSTOMERS, [customer_change(1), customer_change(2, customer_id="bob")]
    )
    payment_days = [("ann", -1), ("ann", 0), ("ann", 6), ("bob", 6), ("ann", 7)]
    rows = [
        payment(
            f"{customer}{day}",
            customer_id=customer,
            event_ts=iso_timestamp_at(days=day),
            _ingested_at=timestamp_at(days=9),
        )
        for customer, day in payment_days
    ]
    report = accounts.compute_cohort_retention(
        create_silver_df(spark, rows), customer_dimension(cdc_df)
    )
    assert values(report, "weeks_since", "cohort_size", "retention") == [
        (0, 2, 1.0),
        (1, 2, 0.5),
    ]


def test_every_change_row_has_one_outcome(spark):
    cdc_rows = [
        customer_change(1),
        customer_change(1),
        customer_change(2),
        customer_change(3, "DELETE"),
        customer_change(4, "DELETE"),
    ]
    cdc_rows += [customer_change(None), customer_change(None, customer_id=None)]
    outcomes = (
        "closed_account idle_delete lost_tie no_key no_seq opened_version unchanged"
    )
    actual = values(
        count_change_outcomes(create_df(spark, CUSTOMERS, cdc_rows)),
        "outcome",
        "n_changes",
    )
    assert actual == [(outcome, 1) for outcome in outcomes.split()]


def test_recovers_only_complete_ids_from_malformed_lines(spark):
    lines = [f'{{"transaction_id": "{suffix}' for suffix in ('t1", "am', 'lost"', "t1")]
    rows = [payment("t1"), *(payment(None, _rescued_data=line) for line in lines)]
    rescued = get_rescued_lines(create_df(spark, TRANSACTIONS, rows), TRANSACTIONS)
    actual = values(rescued, "salvaged_id", "seen_intact")
    assert actual == [(None, False), ("lost", False), ("t1", True)]


def test_merge_classifies_identical_redelivery_as_unchanged(spark):
    existing = [merchant("resent"), merchant("corrected")]
    incoming = [
        merchant("resent", _source_file="b"),
        merchant("corrected", category=None),
        merchant(),
    ]
    actions = classify_merge_actions(
        create_df(spark, MERCHANTS, existing), create_df(spark, MERCHANTS, incoming)
    )
    actual = dict(values(actions, "merchant_id", "merge_action"))
    assert actual == {"resent": "unchanged", "corrected": "updated", "shop": "inserted"}


def test_payment_profiles(spark):
    rows = [
        payment("twice", amount="1", event_ts=iso_timestamp_at(hours=28)),
        payment(
            "twice",
            amount="2",
            event_ts=iso_timestamp_at(hours=28, seconds=1),
            _source_file="b.json",
        ),
        payment("comma", amount="1,5", event_ts="2099-01-01", status="success"),
        payment(
            "missing", amount=None, merchant_id="stall", customer_id="bob", status=None
        ),
        payment("large", amount="1E3", merchant_id=None, customer_id="cy"),
    ]
    bronze = create_df(spark, TRANSACTIONS, rows)
    cdc_df = create_df(
        spark,
        CUSTOMERS,
        [customer_change(1, "INSERT"), customer_change(2, customer_id="bob")],
    )
    merchants = create_df(spark, MERCHANTS, [merchant(), merchant(None)])
    assert values(
        profiles.find_duplicate_ids(bronze), "n_rows", "n_files", "n_contents"
    ) == [(2, 2, 2)]
    assert values(profiles.find_bad_amounts(bronze), "problem") == ["comma", "missing"]
    assert values(profiles.find_future_timestamps(bronze), "kind") == [
        "absurd",
        "future",
        "skew",
    ]
    assert values(profiles.find_unknown_merchants(bronze, merchants)) == [
        (None, 1),
        ("stall", 1),
    ]
    assert values(profiles.find_orphan_customers(bronze, cdc_df)) == [
        ("bob", 1, True),
        ("cy", 1, False),
    ]
    statuses = [(None, 1, False), ("SUCCESS", 3, True), ("success", 1, False)]
    assert values(profiles.count_by_status(bronze)) == statuses
    assert values(profiles.summarize_amounts(bronze))[0] == (
        "all",
        None,
        3,
        1,
        1,
        2,
        1000,
        1000,
    )


def test_out_of_order_count_skips_unparseable_timestamps(spark):
    cdc_rows = [
        customer_change(5),
        customer_change(5),
        customer_change(6, changed_at="never"),
        customer_change(7, changed_at=iso_timestamp_at(days=-1)),
    ]
    assert values(
        profiles.summarize_change_order(create_df(spark, CUSTOMERS, cdc_rows))
    ) == [("ann", 4, 3, 5, 7, 1)]


def test_file_reports_are_sorted_by_name(spark, tmp_path):
    hours = {"c.json": 0, "a.json": 1, "b.json": 1}
    rows = [
        payment(_source_file=name, event_ts=iso_timestamp_at(hours=hour))
        for name, hour in hours.items()
    ]
    file_contents = {"b.json": '{"a": "1", "new": null}', "a.json": '{"a": 1}'}
    lines = [
        (name, TRANSACTIONS.folder, 1, text, timestamp_at())
        for name, text in file_contents.items()
    ]
    export = write_export(tmp_path, {TRANSACTIONS.export: rows, "landing_lines": lines})
    overlaps = jobs.file_ts_overlap(spark, export).select(
        "_source_file", "overlaps_earlier"
    )
    assert overlaps.collect() == [
        ("a.json", False),
        ("b.json", False),
        ("c.json", True),
    ]
    drift = jobs.schema_drift(spark, export).select(
        "field_name", "json_type", "is_new_field"
    )
    assert drift.collect() == [
        ("a", "number", False),
        ("a", "string", False),
        ("new", "null", True),
    ]


def test_exploration_previews_twenty_payments_and_first_fifty_changes(spark, tmp_path):
    cdc_rows = [
        customer_change(seq, customer_id=customer)
        for customer in ("bob", "ann")
        for seq in range(30, 0, -1)
    ]
    tables = {
        TRANSACTIONS.export: [payment(str(n)) for n in range(25)],
        CUSTOMERS.export: cdc_rows,
    }
    jobs.source_exploration(
        spark, write_export(tmp_path, tables), str(tmp_path / "previews")
    )
    expected = [(customer, seq) for customer in ("ann", "bob") for seq in range(1, 31)][
        :50
    ]
    assert (
        spark.table("changes_preview").select("customer_id", "seq").collect()
        == expected
    )
    for name, count in (("payments", 20), ("changes", 50)):
        assert spark.read.json(str(tmp_path / "previews" / name)).count() == count
