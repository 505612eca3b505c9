"""Small integration tests for audits, quality controls, recalls, schema evolution and the data dictionary."""

import shutil

import pytest
from pyspark.sql.functions import col

from tallyhouse.operators.history import START_COLUMN
from tallyhouse.plans.gold.figures import (
    CUSTOMER_360,
    DAILY_KPIS,
    MERCHANT_PERFORMANCE,
    compare_added_attributes,
)
from tallyhouse.plans.lakehouse import pipeline
from tallyhouse.plans.lakehouse.audit import FINDINGS, AUDIT_CHECKS, audit
from tallyhouse.plans.lakehouse.dictionary import build_data_dictionary
from tallyhouse.plans.lakehouse.jobs import lakehouse_audit
from tallyhouse.plans.quality.controls import QualityControls, refresh_file_outcomes
from tallyhouse.plans.quality.recall import recall_files
from tallyhouse.plans.silver.customers import HISTORY
from tallyhouse.plans.silver.payments import PAYMENTS, QUARANTINE
from tallyhouse.sources.feeds import CUSTOMERS, MERCHANTS, TRANSACTIONS
from tallyhouse.sources.warehouse import Warehouse
from tests.odd_export import write_export
from tests.rows import (
    as_line,
    timestamp_at,
    customer_change,
    create_df,
    write_landing_file,
    merchant,
    payment,
    values,
)


def write_first_batch(landing):
    write_landing_file(
        landing,
        TRANSACTIONS,
        "a.json",
        [payment("t1", tip=1), payment("t2"), payment(None)],
    )
    write_landing_file(
        landing, TRANSACTIONS, "b.json", [payment("t1", amount="3")], hour=50
    )
    write_landing_file(
        landing,
        CUSTOMERS,
        "a.json",
        [customer_change(1), customer_change(2, customer_id="bob")],
    )
    write_landing_file(landing, MERCHANTS, "a.json", [merchant()])


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    """Run the pipeline once and return the warehouse and landing path. Tests must not modify either."""
    base_dir = tmp_path_factory.mktemp("published")
    write_first_batch(landing := str(base_dir / "landing"))
    write_landing_file(
        landing, TRANSACTIONS, "2025-12-01/nested.json", [payment("overlooked")]
    )
    return pipeline.run(spark, landing, str(base_dir)), landing


def test_audit_passes_after_run_and_reports_files_in_subdirectories(published):
    warehouse, landing = published
    expected_counts = dict(zip(AUDIT_CHECKS, [4, 2, 2, 2, 2, 1, 1, 1]))
    assert values(audit(warehouse, landing)) == sorted(
        (check, n, 0, True) for check, n in expected_counts.items()
    )
    assert values(warehouse.read(FINDINGS)) == [
        ("stray_file", "raw/transactions/2025-12-01/nested.json")
    ]


def test_each_audit_check_fails_on_duplicates_and_reports_offending_key(
    published, warehouse
):
    shutil.copytree(published[0].path, warehouse.path)
    duplicate_filters = {
        MERCHANTS.bronze_table: "true",
        PAYMENTS: "transaction_id = 't2'",
        HISTORY: "customer_id = 'bob'",
    }
    for table_name, condition in duplicate_filters.items():
        warehouse.table(table_name).append(warehouse.read(table_name).filter(condition))
    assert (
        values(audit(warehouse, published[1]), "n_failed", "holds") == [(1, False)] * 8
    )
    offending_keys = [
        "raw/merchants/a.json",
        "a.json",
        "t2",
        "bob",
        "bob",
        "EUR",
        "EUR",
        "EUR",
    ]
    findings_df = warehouse.read(FINDINGS).filter(col("proof").isin(*AUDIT_CHECKS))
    assert values(findings_df) == sorted(zip(AUDIT_CHECKS, offending_keys))


def test_failed_audit_checks_reflect_pipeline_stage(spark, tmp_path):
    new_records = {
        TRANSACTIONS: payment("new"),
        CUSTOMERS: customer_change(2, city="Dakar"),
    }
    lines = [
        ("b.json", feed.folder, 1, as_line(row), timestamp_at(days=1))
        for feed, row in new_records.items()
    ]
    existing_tables = {
        TRANSACTIONS.export: [payment()],
        CUSTOMERS.export: [customer_change(1)],
    }
    report_df = lakehouse_audit(
        spark, write_export(tmp_path, {**existing_tables, "landing_lines": lines})
    )
    rows = report_df.collect()
    assert len(rows) == 32
    assert {(row.stage, row.proof): row.n_failed for row in rows if not row.holds} == {
        ("landed", "raw_bronze"): 2,
        ("bronze", "bronze_silver"): 1,
        ("bronze", "customer_changes"): 1,
        **{
            ("silver", f"{table}_revenue"): 1
            for table in ("daily", "merchant", "customer")
        },
    }


def test_data_dictionary_describes_every_published_column(published):
    rows = build_data_dictionary(published[0]).collect()
    columns = {(row.table_name, row.column_name): row[3:] for row in rows}
    assert len({row.table_description for row in rows} - {""}) == 10
    assert columns["bronze_transactions", "tip"] == ("raw/transactions", False, 4, 1)
    assert columns["bronze_customers_cdc", "_rescued_data"] == (
        "raw/customers_cdc",
        True,
        2,
        0,
    )
    assert columns[CUSTOMER_360, "phone"] == (
        "silver_customers|silver_transactions",
        True,
        2,
        2,
    )
    assert (
        not {("bronze_merchants", "_unmapped_line"), (QUARANTINE, "currency")}
        & columns.keys()
    )


def test_recall_promotes_remaining_duplicates_and_allows_id_reuse(
    spark, warehouse, landing
):
    write_first_batch(landing)
    pipeline.run_on_warehouse(warehouse, landing)
    files_df = create_df(
        spark, "_source_file string", [("a.json",), ("announced as faulty.json",)]
    )
    assert [values(df, "amount") for df in recall_files(warehouse, files_df)] == [
        [10, 10],
        [3],
    ]
    versions = [table.version for table in warehouse.tables()]
    recall_files(warehouse, files_df)
    assert [table.version for table in warehouse.tables()] == versions
    assert warehouse.read(QUARANTINE).isEmpty()

    write_landing_file(
        landing, TRANSACTIONS, "announced as faulty.json", [payment("t3")], hour=60
    )
    write_landing_file(
        landing, TRANSACTIONS, "corrected.json", [payment("t2", amount="4")], hour=60
    )
    pipeline.run_on_warehouse(warehouse, landing)
    for table_name in (DAILY_KPIS, MERCHANT_PERFORMANCE, CUSTOMER_360):
        assert values(
            warehouse.read(table_name).dropna(subset="revenue"), "revenue"
        ) == [7]


def test_quality_controls_block_bad_files_and_replay_payments_for_late_merchants(
    warehouse, landing
):
    options = pipeline.PipelineOptions(
        QualityControls(gate=True, strict=True, replay=True, expectations=True)
    )
    write_first_batch(landing)
    rows = [
        payment(transaction_id, merchant_id="stall")
        for transaction_id in ("waits", "resent")
    ]
    write_landing_file(
        landing, TRANSACTIONS, "c.json", [*rows, payment("comma", amount="1,5")]
    )
    pipeline.run_on_warehouse(warehouse, landing, options)
    assert values(warehouse.read(QUARANTINE), "transaction_id") == [
        "comma",
        "resent",
        "waits",
    ]

    write_landing_file(landing, MERCHANTS, "d.json", [merchant("stall")], hour=60)
    write_landing_file(landing, TRANSACTIONS, "d.json", rows[1:], hour=60)
    pipeline.run_on_warehouse(warehouse, landing, options)
    assert values(refresh_file_outcomes(warehouse).read()) == [
        ("a.json", 3, 3, 0, 0, 0, 0, None),
        ("b.json", 1, 0, 0, 1, 0, 0, 3),
        ("c.json", 3, 0, 1, 0, 1, 1, 10),
        ("d.json", 1, 0, 0, 1, 0, 0, 10),
    ]
    assert values(audit(warehouse, landing, options.controls), "holds") == [True] * 8
    versions = [table.version for table in warehouse.tables()]
    assert [
        t.version
        for t in pipeline.run_on_warehouse(warehouse, landing, options).tables()
    ] == versions


def test_new_customer_fields_create_versions_and_persist_after_restart(
    spark, warehouse, landing
):
    write_first_batch(landing)
    pipeline.run_on_warehouse(
        warehouse, landing, pipeline.PipelineOptions(new_customer_fields=True)
    )
    changes = [
        customer_change(3, tier="gold", currency="ignored"),
        customer_change(4, effect=2),
        customer_change(5, effect=2),
    ]
    write_landing_file(landing, CUSTOMERS, "b.json", changes, hour=60)
    restarted_warehouse = pipeline.run_on_warehouse(
        Warehouse(spark, warehouse.path), landing
    )
    comparison_df = compare_added_attributes(
        restarted_warehouse.read(HISTORY), restarted_warehouse.read(CUSTOMER_360)
    )
    assert values(
        comparison_df, START_COLUMN, "attribute_name", "attribute_value", "gold_value"
    ) == [
        (1, None, None, None),
        (2, None, None, None),
        (3, "tier", "gold", None),
        (4, "effect", "2", "2"),
    ]
