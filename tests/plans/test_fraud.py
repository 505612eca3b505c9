import math

import pytest
from pyspark.sql.functions import lit

from tallyhouse.plans.fraud import classifier, evaluation, features, monitoring, network
from tallyhouse.plans.fraud.anomalies import mark_for_review
from tallyhouse.plans.fraud.jobs import fraud_model
from tallyhouse.plans.fraud.rules import BigAmountRule, BurstRule
from tallyhouse.sources.feeds import MERCHANTS, TRANSACTIONS
from tests.odd_export import write_export
from tests.rows import (
    timestamp_at,
    create_df,
    iso_timestamp_at,
    merchant,
    payment,
    create_silver_df,
    values,
)


def make_payment_series(customer_id, offsets_seconds, **overrides):
    return [
        payment(
            f"{customer_id}{n:02}",
            customer_id=customer_id,
            event_ts=iso_timestamp_at(seconds=offset),
            **overrides,
        )
        for n, offset in enumerate(offsets_seconds)
    ]


def test_burst_requires_ten_successful_payments_within_two_minutes_inclusive(spark):
    rows = [
        *make_payment_series("exact", [7] + [60] * 8 + [127]),
        *make_payment_series("slow", [7] + [60] * 8 + [127.000001]),
        *make_payment_series("few", [0] * 9),
        *make_payment_series("failed", [0] * 10, status="FAILED"),
    ]
    flagged_df = BurstRule().flag(create_silver_df(spark, rows))
    assert values(flagged_df, "customer_id", "n_burst") == [("exact", 10)] * 10


def test_big_amount_rule_flags_outliers_per_currency(spark):
    amounts_by_currency = {
        "EUR": [10, 20, 40, 80, 9000],
        "XOF": [5000, 9000, 20_000, 40_000],
        "no spread": [10, 10, 10, 9000],
        None: [1, 2, 3, 2000],
    }
    rows = [
        payment(f"{currency}{n}", currency=currency, amount=str(amount))
        for currency, amounts in amounts_by_currency.items()
        for n, amount in enumerate(amounts)
    ]
    expected_z = math.log(9000 / 40) / (1.4826 * math.log(2))
    flagged_df = BigAmountRule().flag(create_silver_df(spark, rows))
    assert values(flagged_df, "transaction_id", "robust_z") == [
        ("EUR4", pytest.approx(expected_z))
    ]


def test_rule_metrics_distinguish_overall_recall_from_recall_in_silver(spark):
    alerts = [("hit", "burst"), ("false alarm", "burst")]
    labels = [
        ("hit", "burst"),
        ("missed", "burst"),
        ("damaged", "burst"),
        ("lost", "burst"),
    ]
    metrics_df = evaluation.evaluate_rules(
        create_df(spark, "transaction_id string, rule_name string", alerts),
        create_df(spark, "transaction_id string, scenario string", labels),
        create_silver_df(spark, map(payment, ["hit", "false alarm", "missed"])),
    )
    assert values(
        metrics_df, "rule_name", "precision_rate", "recall_rate", "recall_in_silver"
    ) == [
        ("any", 0.5, 0.25, 0.5),
        ("big_amount", None, None, None),
        ("burst", 0.5, 0.25, 0.5),
    ]


def test_burst_session_ends_after_gap_over_two_minutes(spark):
    schema = "transaction_id int, customer_id int, merchant_id int, event_ts timestamp, n_burst int"
    rows = [
        (n, 7, n % 2, timestamp_at(seconds=s), n)
        for n, s in enumerate([0, 0, 120, 241, 241])
    ]
    assert values(monitoring.sessionize_bursts(create_df(spark, schema, rows))) == [
        (7, timestamp_at(), timestamp_at(seconds=120), 3, 2, 2),
        (7, timestamp_at(seconds=241), timestamp_at(seconds=241), 2, 2, 4),
    ]


def test_point_in_time_features_exclude_future_and_simultaneous_payments(spark):
    features_df = features.build_point_in_time_features(
        create_silver_df(spark, make_payment_series("a", [0, 0, 120, 120.5]))
    )
    columns = (
        "transaction_id",
        "n_prev_2m",
        "n_prev_1h",
        "seconds_since_prev",
        "is_new_merchant",
    )
    assert values(features_df, *columns) == [
        ("a00", 0, 0, None, True),
        ("a01", 0, 0, None, True),
        ("a02", 2, 2, 120.0, False),
        ("a03", 1, 3, 0.5, False),
    ]


def test_shared_phone_numbers_link_accounts_transitively(spark):
    # These phone numbers are synthetic.
    customer_phones = [
        ("c", "1111 1111"),
        ("b", "+11111111"),
        ("b", "22222222"),
        ("d", "2222-2222"),
    ]
    customer_phones += [("a", "1234567"), ("e", "1234567"), ("f", None)]
    groups_df = network.group_by_shared_phone(
        create_df(spark, "customer_id string, phone string", customer_phones)
    )
    expected = [
        (customer, "b", 3) if customer in "bcd" else (customer, customer, 1)
        for customer in "abcdef"
    ]
    assert values(groups_df) == expected


def test_marks_exact_top_fraction_for_review_despite_ties(either_spark):
    rows = [(f"t{n:03}", 9.0 if n == 70 else float(n % 2)) for n in range(101)]
    scores_df = create_df(
        either_spark, "transaction_id string, anomaly_score double", rows
    )
    actual = values(mark_for_review(scores_df), "transaction_id", "for_review")
    assert actual == [
        (transaction_id, transaction_id in ("t070", "t001", "t003"))
        for transaction_id, _ in rows
    ]


def test_model_trained_without_positive_labels_scores_zero(spark, tmp_path):
    features_df = classifier.build_features(
        create_silver_df(spark, make_payment_series("a", [0, 5], currency=None))
    )
    empty_labels_df = create_df(spark, "transaction_id string", [])
    classifier.train(
        classifier.with_label(features_df, empty_labels_df), str(tmp_path / "model")
    )
    assert values(
        classifier.score(features_df, str(tmp_path / "model")), "fraud_score"
    ) == [0, 0]


def test_velocity_features_count_all_simultaneous_payments(either_spark):
    velocity_df = features.with_velocity_features(
        create_silver_df(either_spark, make_payment_series("a", [0] * 20 + [300]))
    )
    assert values(velocity_df, "pace_2m", "pace_10m") == [(1, 21)] + [(20, 21)] * 20


def test_extreme_amounts_have_distinct_robust_z_scores(spark):
    amounts = ["0.01", "1", *["99", "100", "101"] * 3, "1000", "1000000"]
    rows = [payment(f"t{n}", amount=amount) for n, amount in enumerate(amounts)]
    assert (
        len(
            set(
                values(
                    classifier.build_features(create_silver_df(spark, rows)), "robust_z"
                )
            )
        )
        == 7
    )


def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path):
    rows = [
        row
        for n in range(6)
        for row in make_payment_series(f"c{n}", [1000 * n - 3000] * (1 + n % 2 * 11))
    ]

    def train_and_score(subdir, fraudster_ids):
        labels = [
            (row["transaction_id"], "burst")
            for row in rows
            if row["customer_id"] in fraudster_ids
        ]
        tables = {"transaction_feed": rows, "fraud_truth": labels}
        (tmp_path / subdir).mkdir()
        scores_df = fraud_model(
            spark, write_export(tmp_path / subdir, tables), train_until=timestamp_at()
        )
        return values(scores_df, "transaction_id", "fraud_score")

    baseline_scores = train_and_score("honest", ["c1"])
    assert baseline_scores == train_and_score("confirmed", ["c1", "c3", "c4"])
    assert len({score for _, score in baseline_scores}) > 1


def test_duplicate_charge_window_is_one_minute_inclusive(spark):
    rows = make_payment_series("a", [0, 60, 120.000001]) + [
        payment("other", customer_id="a", amount="11")
    ]
    duplicates_df = features.find_duplicate_charges(create_silver_df(spark, rows))
    assert values(
        duplicates_df, "transaction_id", "previous_transaction_id", "gap_seconds"
    ) == [("a01", "a00", 60.0)]


def test_notification_requires_more_than_two_alerts_per_thousand(spark):
    payments_df = spark.range(1000).withColumn("event_ts", lit(timestamp_at()))
    rows = [
        (rule, "ann", timestamp_at()) for rule in ["burst"] * 2 + ["big_amount"] * 3
    ]
    alerts_df = create_df(
        spark, "rule_name string, customer_id string, event_ts timestamp", rows
    )
    notifications_df = monitoring.days_to_notify(alerts_df, payments_df)
    assert values(
        notifications_df, "rule_name", "n_customers", "alerts_per_thousand"
    ) == [("big_amount", 1, 3.0)]


def test_money_at_risk_deduplicates_alerts_per_payment(spark):
    payments_df = create_silver_df(
        spark, [payment("flagged"), payment("plain", amount="30")]
    )
    alert_df = payments_df.filter("transaction_id = 'flagged'")
    merchants_df = create_df(spark, MERCHANTS, [merchant()])
    risk_df = monitoring.money_at_risk(
        alert_df.union(alert_df), payments_df, merchants_df
    )
    assert values(risk_df, "category", "n_alerted", "amount_at_risk", "risk_share") == [
        ("FOOD", 1, 10, 0.25)
    ]


def test_fraud_ring_edge_requires_three_burst_payments(spark):
    rows = [("ann", "shop")] * 3 + [("bob", "shop")] * 3 + [("bob", "stall")] * 2
    rings_df = network.find_fraud_rings(
        create_df(spark, "customer_id string, merchant_id string", rows)
    )
    assert values(rings_df, "member_id", "ring_id", "n_customers", "n_merchants") == [
        (member, "ann", 2, 1) for member in ("ann", "bob", "shop")
    ]


def test_assigns_cause_to_each_false_negative(spark):
    rows = [
        payment("caught"),
        payment("below_thresholds"),
        payment("quarantined", amount=None),
    ]
    rows.append(payment("not_successful", status="FAILED"))
    causes = ["below_thresholds", "not_successful", "quarantined", "unreadable"]
    labels = [(transaction_id, "burst") for transaction_id in ("caught", *causes)]
    false_negatives_df = evaluation.find_false_negatives(
        create_df(spark, "transaction_id string", [("caught",)]),
        create_df(spark, "transaction_id string, scenario string", labels),
        create_silver_df(spark, rows),
        create_df(spark, TRANSACTIONS, rows),
    )
    assert values(false_negatives_df, "transaction_id", "cause") == list(
        zip(causes, causes)
    )


def test_burst_parameter_sweep_shows_precision_recall_tradeoff(spark):
    payments_df = create_silver_df(
        spark,
        make_payment_series("fraud", [0, 1, 2, 50])
        + make_payment_series("honest", [0, 30, 60]),
    )
    labels = [(f"fraud{n:02}", "burst") for n in range(4)]
    labels = create_df(spark, "transaction_id string, scenario string", labels)
    metrics_df = evaluation.sweep_burst_rule(
        payments_df, labels, periods=[10, 60], counts=[3]
    )
    assert values(metrics_df, "period_seconds", "precision_rate", "recall_rate") == [
        (10, 1.0, 0.75),
        (60, 4 / 7, 1.0),
    ]
