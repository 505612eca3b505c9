from decimal import Decimal

import pytest

from tallyhouse.operators.checks import IntegrityError
from tallyhouse.plans.gold.figures import DAILY_KPIS
from tallyhouse.plans.gold.refresh import refresh_gold
from tallyhouse.plans.quality import changes, reconcile
from tallyhouse.plans.quality.expectations import (
    expectation_metrics,
    enforce_failure_thresholds,
)
from tallyhouse.plans.quality.gate import HELD, publish_through_gate
from tallyhouse.plans.quality.repair import replay_quarantine
from tallyhouse.plans.silver.customers import HISTORY, customer_history
from tallyhouse.plans.silver.merchants import MERCHANT_RECORDS
from tallyhouse.plans.silver.payments import PAYMENTS, QUARANTINE, route_payments
from tallyhouse.plans.silver.validation import classify
from tallyhouse.sources.feeds import CUSTOMERS, MERCHANTS, TRANSACTIONS
from tallyhouse.sources.scratch import materialize
from tests.rows import (
    timestamp_at,
    customer_change,
    create_df,
    payment,
    create_silver_df,
    values,
)


def test_gate_holds_file_only_above_ten_percent_rejection_rate(spark, warehouse):
    def make_file_rows(file_name, valid_count):
        return [
            payment(txn_id, _source_file=file_name)
            for txn_id in (None, *map(str, range(valid_count)))
        ]

    bronze = create_df(
        spark, TRANSACTIONS, make_file_rows("a", 8) + make_file_rows("b", 9)
    )
    report = publish_through_gate(warehouse, bronze)
    assert values(report) == [("a", 9, 1, True, 0), ("b", 10, 1, False, 9)]
    assert values(warehouse.read(HELD), "_source_file") == ["a"] * 9
    assert values(warehouse.read(QUARANTINE), "_source_file") == ["b"]


def test_replay_inserts_repaired_payments_once_without_overwriting(spark, warehouse):
    rows = [
        payment("grouped", amount="1,234.56"),
        payment("spaced", amount="1 234,56", status=" success "),
        payment("hopeless", amount="1.234,56", status="failed"),
        payment("stored"),
        payment("stored", amount="1 000", _ingested_at=timestamp_at(hours=1)),
    ]
    bronze = create_df(spark, TRANSACTIONS, rows)
    route_payments(warehouse, classify(bronze))
    assert values(replay_quarantine(warehouse), "amount") == [Decimal("1234.56")] * 2
    assert replay_quarantine(warehouse).isEmpty()
    assert values(warehouse.read(PAYMENTS), "amount") == [10, *[Decimal("1234.56")] * 2]
    assert values(warehouse.read(QUARANTINE), "amount", "status") == [
        ("1.234,56", "failed")
    ]
    assert values(reconcile.reconcile_bronze_to_silver(warehouse, bronze)) == [
        ("a.json", 5, 3, 1, 1, 1)
    ]


def test_silver_reconciliation_fails_on_missing_payment(spark, warehouse):
    rows = [
        payment("a"),
        payment("a"),
        payment("a", amount="99"),
        payment("b"),
        payment(None),
    ]
    bronze = create_df(spark, TRANSACTIONS, rows)
    payments_table = route_payments(warehouse, classify(bronze))
    assert values(reconcile.reconcile_bronze_to_silver(warehouse, bronze)) == [
        ("a.json", 5, 2, 1, 2, 1)
    ]
    payments_table.overwrite(payments_table.read().filter("transaction_id != 'b'"))
    with pytest.raises(IntegrityError, match="do not balance"):
        reconcile.reconcile_bronze_to_silver(warehouse, bronze)


def test_gold_reconciliation_fails_on_double_counted_revenue(spark, warehouse):
    warehouse.table(PAYMENTS).append(create_silver_df(spark, [payment()]))
    warehouse.table(HISTORY).append(
        customer_history(create_df(spark, CUSTOMERS, [customer_change(1)]))
    )
    warehouse.table(MERCHANT_RECORDS).create(MERCHANTS.schema)
    refresh_gold(warehouse)
    warehouse.table(DAILY_KPIS).append(warehouse.read(DAILY_KPIS))
    with pytest.raises(IntegrityError, match="do not balance"):
        reconcile.reconcile_gold_to_silver(warehouse)


def test_change_is_stale_only_if_higher_seq_arrived_strictly_earlier(spark):
    rows = [
        customer_change(5, city="Dakar"),
        customer_change(3),
        customer_change(4, _source_file="b.json"),
    ]
    cdc_df = create_df(spark, CUSTOMERS, rows)
    assert values(changes.find_stale_changes(cdc_df), "seq", "newest_seq") == [(4, 5)]
    with pytest.raises(IntegrityError):
        changes.validate_current_versions(
            cdc_df, customer_history(cdc_df.filter("seq < 5"))
        )


def test_enforces_expectation_failure_thresholds(spark):
    payments = create_df(spark, TRANSACTIONS, [payment("a"), payment("b", amount=None)])
    empty_feeds = create_df(spark, CUSTOMERS, []), create_df(spark, MERCHANTS, [])
    metrics = materialize(expectation_metrics(payments, *empty_feeds))
    enforce_failure_thresholds(metrics, {"amount_invalide": 0.5, "stale_change": 0})
    with pytest.raises(IntegrityError, match="amount_invalide"):
        enforce_failure_thresholds(metrics, {"amount_invalide": 0.49})
    with pytest.raises(ValueError, match="misspelled"):
        enforce_failure_thresholds(metrics, {"misspelled": 1})
