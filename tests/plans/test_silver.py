from decimal import Decimal
from uuid import NAMESPACE_OID, uuid5

import pytest
from pyspark.sql.functions import lit, udf

from tallyhouse.operators.checks import IntegrityError
from tallyhouse.operators.history import END_COLUMN, START_COLUMN
from tallyhouse.plans.bronze.compaction import compact
from tallyhouse.plans.silver import payments
from tallyhouse.plans.silver.customers import (
    CUSTOMER_QUARANTINE,
    customer_history,
    refresh_customers,
)
from tallyhouse.plans.silver.merchants import latest_merchants
from tallyhouse.plans.silver.seen_ids import find_stored_duplicates
from tallyhouse.plans.silver.validation import classify
from tallyhouse.sources.feeds import CUSTOMERS, MERCHANTS, TRANSACTIONS
from tallyhouse.sources.tables import Table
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

# (overrides to a valid payment, expected rejection reasons). Ingestion is at BASE_TIME + 4 hours.
VALIDATION_CASES = [
    ({}, []),
    ({"amount": "3,5", "status": "PENDING", "currency": None, "channel": "?"}, []),
    ({"customer_id": "", "merchant_id": "M-UNKNOWN", "status": "FAILED"}, []),
    ({"amount": "0.005"}, []),
    ({"amount": "0.004"}, ["amount_invalide"]),
    ({"amount": "-0.01"}, ["amount_invalide"]),
    ({"amount": "ten"}, ["amount_invalide"]),
    ({"event_ts": iso_timestamp_at(hours=28)}, []),
    ({"event_ts": iso_timestamp_at(hours=28, microseconds=1)}, ["event_ts_futur"]),
    ({"event_ts": "2000-01-01"}, []),
    ({"event_ts": "12:00:00"}, ["event_ts_invalide"]),
    ({"status": "Success"}, ["status_invalide"]),
    (
        {"status": "FAILED ", "merchant_id": None},
        ["merchant_id_null", "status_invalide"],
    ),
    (
        dict.fromkeys(["status", "event_ts", "amount", "customer_id"]),
        ["customer_id_null", "amount_invalide", "event_ts_invalide", "status_invalide"],
    ),
    ({"transaction_id": None}, ["ligne_json_illisible"]),
    (dict.fromkeys(TRANSACTIONS.columns), ["ligne_json_illisible"]),
]


@pytest.fixture(scope="module")
def classified(spark):
    rows = [
        payment(**faults, _source_file=repr(faults)) for faults, _ in VALIDATION_CASES
    ]
    classified_rows = classify(create_df(spark, TRANSACTIONS, rows)).collect()
    return {row["_source_file"]: row for row in classified_rows}


@pytest.mark.parametrize(("faults", "reasons"), VALIDATION_CASES)
def test_rejection_reasons(classified, faults, reasons):
    row = classified[repr(faults)]
    assert (row.rejection_reasons, row.is_valid) == (reasons, not reasons)


def test_strict_rejection_reasons_follow_default_reasons(spark):
    bronze_df = create_df(
        spark,
        TRANSACTIONS,
        [payment("a"), payment("b", amount="1,2,3", merchant_id="x")],
    )
    merchants_df = create_df(spark, MERCHANTS, [merchant(), merchant(), merchant(None)])
    classified_df = classify(
        bronze_df, reject_commas=True, known_merchants=merchants_df
    )
    assert values(classified_df, "transaction_id", "rejection_reasons") == [
        ("a", []),
        ("b", ["amount_invalide", "amount_virgule", "merchant_inconnu"]),
    ]


def test_deduplication_keeps_first_valid_record_per_id(spark):
    rows = [
        payment(
            "by time",
            amount="2",
            _source_file="z.json",
            _ingested_at=timestamp_at(hours=1),
        ),
        payment("by time", amount="1"),
        payment("by file", amount="2"),
        payment("by file", amount="1", _source_file="b.json"),
        payment("by value", amount="2"),
        payment("by value", amount="10"),
        payment("by validity", amount="2"),
        payment(
            "by validity", amount="1", status=None, _ingested_at=timestamp_at(hours=1)
        ),
    ]
    assert values(create_silver_df(spark, rows * 2), "amount") == [Decimal(2)] * 4


def test_merge_replaces_stored_payment_only_with_earlier_duplicate(spark, warehouse):
    stored_rows = [
        payment(transaction_id, amount="5")
        for transaction_id in ("later", "earlier", "tied", "alone")
    ]
    new_rows = [
        payment("later", amount="1", _ingested_at=timestamp_at(days=400)),
        payment("earlier", amount="9", _ingested_at=timestamp_at(hours=1)),
        payment("tied", amount="6"),
        payment("new"),
    ]
    table = payments.merge_payments(
        warehouse.table(payments.PAYMENTS), create_silver_df(spark, stored_rows)
    )
    expected = values(create_silver_df(spark, stored_rows + new_rows))
    for _ in range(2):
        assert (
            values(
                payments.merge_payments(table, create_silver_df(spark, new_rows)).read()
            )
            == expected
        )


def test_merge_deduplicates_after_replacement_and_compaction(spark, warehouse):
    table = warehouse.table(payments.PAYMENTS)
    for transaction_id, day in [("t1", 10), ("t1", 1), ("t2", 1), ("t1", 5), ("t2", 2)]:
        payments.merge_payments(
            table,
            create_silver_df(
                spark, [payment(transaction_id, _ingested_at=timestamp_at(days=day))]
            ),
        )
        assert compact(warehouse, table.name) == []
    assert values(table.read(), "_ingested_at") == [timestamp_at(days=1)] * 2


def test_finds_duplicates_in_batch_too_large_to_broadcast(
    spark_at_scale, tmp_path, capsys
):
    def create_batch(numbers, **overrides):
        ids = (uuid5(NAMESPACE_OID, str(number)).hex for number in numbers)
        return create_silver_df(
            spark_at_scale,
            [payment(transaction_id, **overrides) for transaction_id in ids],
        )

    table = Table(spark_at_scale, str(tmp_path)).append(create_batch(range(20_000)))
    late_df = create_batch(
        range(19_990, 20_005), amount="1", _ingested_at=timestamp_at(days=1)
    )
    payments.merge_payments(table, late_df)
    assert values(table.read().groupBy("amount").count()) == [(1, 5), (10, 20_000)]

    find_stored_duplicates(table, late_df.select("transaction_id")).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.index("Bucketed: true") < plan.index(
        "Exchange"
    )


def test_batch_is_parsed_once_for_payments_and_quarantine(spark, warehouse):
    read_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda amount: read_count.add(1) or amount, "string"
    ).asNondeterministic()
    payments.route_payments(
        warehouse, classify(create_df(spark, TRANSACTIONS, [payment("stored")]))
    )
    batch_df = create_df(
        spark, TRANSACTIONS, [payment("new"), payment("stored"), payment(None)]
    )
    payments.route_payments(
        warehouse, classify(batch_df.withColumn("amount", counting_udf("amount")))
    )
    assert read_count.value == 3
    assert values(warehouse.read(payments.PAYMENTS), "transaction_id") == [
        "new",
        "stored",
    ]


@pytest.mark.parametrize("failing", [payments.PAYMENTS, payments.QUARANTINE])
def test_retry_completes_partially_committed_refresh(
    spark, warehouse, monkeypatch, failing
):
    bronze_df = create_df(
        spark, TRANSACTIONS, [payment("good"), payment("bad", status=None)]
    )
    warehouse.table(TRANSACTIONS.bronze_table).append(bronze_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse.table(failing), "replace", lambda *_: 1 / 0)
        payments.refresh_payments(warehouse)
    assert values(payments.refresh_payments(warehouse).read(), "transaction_id") == [
        "good"
    ]
    assert values(warehouse.read(payments.QUARANTINE), "transaction_id") == ["bad"]


def test_duplicate_ids_fail_integrity_check(spark, warehouse, monkeypatch):
    monkeypatch.setattr(payments, "first_copies", lambda df: df)
    payment_df = create_silver_df(spark, [payment()])
    with pytest.raises(IntegrityError, match="stored twice: 1"):
        payments.merge_payments(
            warehouse.table(payments.PAYMENTS), payment_df.union(payment_df)
        )


def test_keeps_latest_merchant_record_including_nulls(spark):
    rows = [
        merchant(),
        merchant(category=None, _ingested_at=timestamp_at(days=1)),
        *[merchant(None)] * 2,
    ]
    latest_df = latest_merchants(create_df(spark, MERCHANTS, rows))
    assert values(latest_df, "merchant_id", "category") == [
        (None, "FOOD"),
        ("shop", None),
    ]


def test_late_change_splits_version_and_applies_former_noop_change(spark, warehouse):
    batches = [customer_change(1), customer_change(5), customer_change(None)], [
        customer_change(3, city="Dakar")
    ]
    for batch in batches:
        warehouse.table(CUSTOMERS.bronze_table).append(
            create_df(spark, CUSTOMERS, batch)
        )
        history_df = refresh_customers(warehouse).read()
    expected = [(1, 3, "Lyon"), (3, 5, "Dakar"), (5, None, "Lyon")]
    assert values(history_df, START_COLUMN, END_COLUMN, "city") == expected
    assert values(warehouse.read(CUSTOMER_QUARANTINE), "seq") == [None]


def test_single_customer_change_reads_and_rewrites_one_bucket(
    spark, warehouse, monkeypatch
):
    change_log = warehouse.table(CUSTOMERS.bronze_table)
    change_log.append(
        create_df(
            spark,
            CUSTOMERS,
            [customer_change(1, customer_id=f"c{n}") for n in range(100)],
        )
    )
    files_before = set(refresh_customers(warehouse).read().inputFiles())
    change_log.append(
        create_df(
            spark, CUSTOMERS, [customer_change(2, customer_id="c7", city="Dakar")]
        )
    )
    read_calls, original = [], Table.read
    with monkeypatch.context() as patch:
        patch.setattr(
            Table,
            "read",
            lambda table, partitions: read_calls.append(partitions)
            or original(table, partitions),
        )
        history = refresh_customers(warehouse)
    assert [len(partitions) for partitions in read_calls] == [1, 1]
    assert (
        len(files_before) == 8
        and len(files_before - set(history.read().inputFiles())) == 1
    )
    assert history.read().count() == 101


def test_extra_source_columns_do_not_shadow_derived_columns(spark):
    extra_columns = dict.fromkeys(
        ["amount_clean", "event_ts_clean", "is_valid", "effect"], lit("x")
    )
    bronze_df = create_df(spark, TRANSACTIONS, [payment()]).withColumns(extra_columns)
    assert values(payments.clean_payments(bronze_df), "amount") == [10]
    changes_df = create_df(spark, CUSTOMERS, [customer_change(1)]).withColumns(
        extra_columns
    )
    assert values(customer_history(changes_df), START_COLUMN) == [1]
