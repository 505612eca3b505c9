"""Check that large tables are not scanned more often than needed. All test data is synthetic."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import isnotnull, xxhash64
from pyspark.sql.classic.dataframe import DataFrame

from tallyhouse.operators import sieve
from tallyhouse.operators.skew import HOT_KEY_ROWS_SETTING
from tallyhouse.plans.gold.figures import DAILY_KPIS
from tallyhouse.plans.lakehouse import jobs, pipeline
from tallyhouse.plans.lakehouse.audit import FINDINGS, audit
from tallyhouse.plans.privacy import erasure
from tallyhouse.plans.quality.controls import (
    QualityControls,
    refresh_file_outcomes,
    refresh_metrics,
)
from tallyhouse.plans.quality.gate import HELD, withhold_files
from tallyhouse.plans.quality.repair import RELEASED
from tallyhouse.plans.silver.customers import (
    ERASURE,
    HISTORY,
    RECORD_RANK,
    CUSTOMER_QUARANTINE,
    refresh_customers,
)
from tallyhouse.plans.silver.payments import PAYMENTS, QUARANTINE
from tallyhouse.sources.feeds import CUSTOMERS, MERCHANTS, TRANSACTIONS
from tallyhouse.sources.summaries import SummaryCache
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
    create_silver_df,
    values,
)

BRONZE_TABLE = TRANSACTIONS.bronze_table
VALID_PAYMENTS = [payment(f"t{number}") for number in range(200)]
EDGE_CASE_PAYMENTS = [
    payment("t1", amount="7", _ingested_at=timestamp_at(hours=1)),
    payment("t2"),
    payment("t3", status=None),
    payment("t4", merchant_id="stall"),
    payment("nameless", merchant_id=None),
    *[payment(None)] * 2,
]


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return a warehouse with a hot-key threshold low enough to treat 200 rows as a large input."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, 100)
    return Warehouse(session, str(tmp_path / "warehouse"))


@pytest.fixture(params=["sparse", "full"])
def any_sieve(request, monkeypatch):
    """Run the test with both sparse and saturated hash prefilters.

    A saturated filter matches every row, as happens with a very large number of keys.
    """
    if request.param == "full":
        monkeypatch.setattr(
            sieve, "fingerprint", lambda keys: xxhash64(*keys).bitwiseAND(0)
        )


def deliver(warehouse, feed, rows):
    return warehouse.table(feed.bronze_table).append(
        create_df(warehouse.spark, feed, rows)
    )


@contextmanager
def counting_scans():
    """Count scans of each published table by the Spark actions run inside the block.

    The yielded Counter is populated only after the block exits.
    """
    leaf_nodes, scans = [], Counter()

    def instrument(action):
        def wrapper(df_or_writer, *args, **kwargs):
            df = (
                df_or_writer
                if isinstance(df_or_writer, DataFrame)
                else df_or_writer._df
            )
            plan_leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
            leaf_nodes.extend([plan_leaves.apply(i) for i in range(plan_leaves.size())])
            return action(df_or_writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("collect", "count", "isEmpty", "toArrow"):
            patch.setattr(DataFrame, name, instrument(getattr(DataFrame, name)))
        for name in ("parquet", "insertInto"):
            patch.setattr(
                DataFrameWriter, name, instrument(getattr(DataFrameWriter, name))
            )
        yield scans
    for relation in (
        leaf.relation() for leaf in leaf_nodes if leaf.nodeName() == "LogicalRelation"
    ):
        if (root_paths := relation.location().rootPaths()).nonEmpty():
            write_dir = Path(root_paths.head().toUri().getPath()).parent
            manifests = write_dir.parent.glob("_published/*.json")
            if any(
                f'"{write_dir.name}"' in manifest.read_text() for manifest in manifests
            ):
                scans[write_dir.parent.name] += 1


def test_audits_in_same_run_rescan_only_changed_payment_tables(
    spark, tmp_path, monkeypatch
):
    scanned_tables = []

    def audit_and_record_scans(*args, **kwargs):
        with counting_scans() as scans:
            results = audit(*args, **kwargs)
        scanned_tables.append(scans.keys() & {BRONZE_TABLE, PAYMENTS})
        return results

    monkeypatch.setattr(jobs, "audit", audit_and_record_scans)
    lines = [
        (
            "b.json",
            TRANSACTIONS.folder,
            1,
            as_line(payment("new")),
            timestamp_at(days=1),
        )
    ]
    tables = {TRANSACTIONS.export: [payment()], "landing_lines": lines}
    jobs.lakehouse_audit(spark, write_export(tmp_path, tables))
    assert scanned_tables == [
        {BRONZE_TABLE, PAYMENTS},
        {BRONZE_TABLE},
        {PAYMENTS},
        set(),
    ]


def test_audits_with_shared_summary_cache_detect_all_changes(warehouse, landing):
    def run_audit():
        audit(warehouse, landing, summaries=summary_cache)
        return set(values(warehouse.read(FINDINGS)))

    def duplicate_rows(table_name, condition="true"):
        warehouse.table(table_name).append(warehouse.read(table_name).filter(condition))

    write_landing_file(
        landing, TRANSACTIONS, "a.json", [payment("t1", currency=None)] * 2
    )
    write_landing_file(landing, TRANSACTIONS, "b.json", [payment("t2")])
    write_landing_file(landing, TRANSACTIONS, "c.json", [payment(None), ""])
    write_landing_file(
        landing,
        CUSTOMERS,
        "a.json",
        [customer_change(1), customer_change(1), customer_change(2, customer_id=None)],
    )
    pipeline.run_on_warehouse(warehouse, landing)
    summary_cache = SummaryCache()
    assert run_audit() == set()

    duplicate_rows(QUARANTINE)
    duplicate_rows(DAILY_KPIS, "currency = 'EUR'")
    expected = {("bronze_silver", "c.json"), ("daily_revenue", "EUR")}
    assert run_audit() == expected

    withhold_files(
        warehouse, create_df(warehouse.spark, "_source_file string", [("b.json",)])
    )
    duplicate_rows(HISTORY)
    write_landing_file(landing, MERCHANTS, "a.json", [merchant()])
    expected |= {("bronze_silver", "b.json"), ("raw_bronze", "raw/merchants/a.json")}
    expected |= {("customer_changes", "ann"), ("no_overlap", "ann")}
    assert run_audit() == expected

    duplicate_rows(PAYMENTS, "currency IS NULL")
    deliver(warehouse, CUSTOMERS, [customer_change(3, customer_id="bob")])
    expected |= {("bronze_silver", "a.json"), ("no_duplicates", "t1")}
    expected |= {
        (f"{table}_revenue", None) for table in ("daily", "merchant", "customer")
    }
    expected |= {
        ("customer_changes", "bob"),
        ("raw_bronze", "raw/customers_cdc/a.json"),
    }
    assert run_audit() == expected


def test_strict_load_scans_for_duplicate_and_invalid_rows_once(warehouse, any_sieve):
    deliver(warehouse, TRANSACTIONS, VALID_PAYMENTS + EDGE_CASE_PAYMENTS)
    deliver(warehouse, MERCHANTS, [merchant(), merchant(), merchant(None)])
    with counting_scans() as scans:
        QualityControls(strict=True).refresh_payments(warehouse)
    assert values(warehouse.read(PAYMENTS), "amount") == [7] + [10] * 199
    assert values(
        warehouse.read(QUARANTINE), "transaction_id", "rejection_reasons"
    ) == [
        *[(None, ["ligne_json_illisible"])] * 2,
        ("nameless", ["merchant_id_null"]),
        ("t3", ["status_invalide"]),
        ("t4", ["merchant_inconnu"]),
    ]
    # One scan each for merchants, dates and IDs, then one each for potentially invalid rows,
    # duplicate or rejected rows, and unique rows.
    assert scans[BRONZE_TABLE] == 6


def test_clean_load_leaves_quarantine_empty(warehouse):
    deliver(warehouse, TRANSACTIONS, VALID_PAYMENTS)
    deliver(warehouse, MERCHANTS, [merchant()])
    QualityControls(gate=True, strict=True, replay=True).refresh_payments(warehouse)
    report = refresh_file_outcomes(warehouse).read()
    assert values(report) == [("a.json", 200, 0, 0, 200, 0, 0, 2000)]


def test_metrics_count_violations_and_duplicates_in_one_scan(warehouse, any_sieve):
    deliver(warehouse, TRANSACTIONS, VALID_PAYMENTS + EDGE_CASE_PAYMENTS)
    deliver(warehouse, CUSTOMERS, [customer_change(1)])
    deliver(warehouse, MERCHANTS, [merchant()])
    with counting_scans() as scans:
        metrics = refresh_metrics(warehouse).read()
    assert values(
        metrics.filter("n_failed > 0"), "expectation", "n_checked", "n_failed"
    ) == [
        ("duplicate_id", 207, 3),
        ("ligne_json_illisible", 207, 2),
        ("merchant_id_null", 207, 1),
        ("status_invalide", 207, 1),
        ("unknown_merchant", 207, 1),
    ]
    # The other two scans read only transaction IDs and merchant IDs, respectively.
    assert scans[BRONZE_TABLE] == 3


def test_file_report_scans_payments_once(warehouse, any_sieve):
    rows = [
        *[payment("direct")] * 2,
        payment("late", amount="5"),
        payment("unfiled", _source_file=None),
        payment("foreign", currency=None, _source_file="b.json"),
        payment("failed", status="FAILED", _source_file="b.json"),
    ]
    released = [
        ("late", "a.json"),
        ("unfiled", None),
        ("direct", "b.json"),
        (None, "b.json"),
    ] * 2
    bronze = deliver(warehouse, TRANSACTIONS, rows).read()
    spark = warehouse.spark
    warehouse.table(PAYMENTS).append(create_silver_df(spark, rows))
    released_ids = create_df(
        spark, "transaction_id string, _source_file string", released
    )
    warehouse.table(RELEASED).append(released_ids)
    for name in (HELD, QUARANTINE):
        warehouse.table(name).append(bronze.filter("false"))
    with counting_scans() as scans:
        report = refresh_file_outcomes(warehouse).read()
    assert values(report) == [
        (None, 1, 0, 0, 0, 1, 0, 10),
        ("a.json", 3, 0, 0, 1, 1, 1, 15),
        ("b.json", 2, 0, 0, 2, 0, 0, None),
    ]
    assert scans[PAYMENTS] == 1


def read_parquet_as_text(folder):
    return str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in folder.rglob("part-*.parquet")
        ]
    )


def test_erasure_scans_each_table_once_for_lookup_and_once_for_rewrite(
    warehouse, any_sieve, tmp_path
):
    closed_customer = {
        "customer_id": "gone",
        "full_name": "PRIVATE name",
        "phone": "PRIVATE phone",
    }
    # Synthetic truncated JSON line.
    truncated_line = '{"customer_id": "gone", "full_name": "PRIVATE na'
    cdc_rows = [
        *(customer_change(1, customer_id=f"c{number}") for number in range(20)),
        *[customer_change(1, **closed_customer)] * 2,
        customer_change(2, customer_id="gone", full_name=None, phone=None),
        customer_change(3, "DELETE", **closed_customer),
        customer_change(None, customer_id=None, _rescued_data=truncated_line),
        customer_change(4, customer_id=None),
    ]
    cdc_table = deliver(warehouse, CUSTOMERS, cdc_rows)
    history_table = refresh_customers(warehouse)
    with counting_scans() as scans:
        erasure.erase_closed_customers(warehouse)
    erased = cdc_table.read().filter(isnotnull(ERASURE))
    assert values(erased, "customer_id", "seq", RECORD_RANK) == [
        (None, None, 0),
        *[("gone", 1, 1)] * 2,
        ("gone", 2, 0),
        ("gone", 3, 1),
    ]
    assert values(cdc_table.read(), "full_name") == [None] * 5 + ["Ann Example"] * 21
    assert (
        values(history_table.read(), "full_name") == [None] * 2 + ["Ann Example"] * 20
    )
    assert "PRIVATE" not in read_parquet_as_text(tmp_path)

    versions = cdc_table.version, history_table.version
    with counting_scans() as noop_scans:
        erasure.erase_closed_customers(warehouse)
    assert (cdc_table.version, history_table.version) == versions
    # The CDC table needs one extra scan to find the closed accounts.
    assert scans == {cdc_table.name: 3, HISTORY: 2, CUSTOMER_QUARANTINE: 2}
    assert noop_scans == {cdc_table.name: 2, HISTORY: 1, CUSTOMER_QUARANTINE: 1}


def test_erasure_detects_and_removes_files_left_by_interrupted_run(
    warehouse, tmp_path, monkeypatch
):
    def raise_os_error(*_args):
        raise OSError("rehearsed failure")

    cdc_table = deliver(
        warehouse,
        CUSTOMERS,
        [customer_change(1, phone="PRIVATE phone"), customer_change(2, "DELETE")],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="rehearsed"):
        patch.setattr(erasure, "flag_known", raise_os_error)
        erasure.erase_closed_customers(warehouse)
    pii_folders = sorted(
        f"{cdc_table.folder.path}/{name}"
        for name in cdc_table.folder.glob("_write=*/_part=*")
    )
    with pytest.raises(erasure.IncompleteErasureError) as exc_info:
        erasure.erase_closed_customers(Warehouse(warehouse.spark, warehouse.path))
    assert exc_info.value.folders == pii_folders
    erasure.erase_closed_customers(warehouse)
    assert "PRIVATE" not in read_parquet_as_text(tmp_path)
