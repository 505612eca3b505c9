"""PII masking and erasure tests. All names, phone numbers, secrets and malformed lines are synthetic."""

from hashlib import sha256
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tallyhouse.operators.history import END_COLUMN, START_COLUMN
from tallyhouse.plans.privacy.erasure import (
    IncompleteErasureError,
    erase_closed_customers,
)
from tallyhouse.plans.privacy.roles import publish_views, build_role_view
from tallyhouse.plans.silver.customers import (
    HISTORY,
    LATEST_CHANGES,
    customer_history,
    refresh_customers,
    refresh_latest_changes,
)
from tallyhouse.plans.star.dimensions import DIM_CUSTOMER, refresh_dim_customer
from tallyhouse.sources.feeds import CUSTOMERS
from tallyhouse.sources.scratch import materialize, shared_folder
from tallyhouse.sources.warehouse import StaleTableError, Warehouse
from tests.rows import customer_change, create_df, values

NAMES_AND_PHONES = [
    (None, None),
    ("", ""),
    (" Bo", "1234"),
    ("𝒜da Example", "+00 12345"),
]


@pytest.fixture(scope="module")
def history(spark):
    cdc_rows = [
        customer_change(seq, full_name=name, phone=phone)
        for seq, (name, phone) in enumerate(NAMES_AND_PHONES)
    ]
    return materialize(customer_history(create_df(spark, CUSTOMERS, cdc_rows)))


def get_pii_for_role(role, history):
    view = build_role_view(history, role, "test-secret")
    return [row[1:] for row in values(view, START_COLUMN, "full_name", "phone")]


def test_compliance_view_leaves_pii_unmasked(history):
    assert get_pii_for_role("compliance", history) == NAMES_AND_PHONES


def test_support_view_shows_only_initial_and_last_digits(history):
    expected = [(None, None), ("***", ""), (" ***", "****"), ("𝒜***", "*****2345")]
    assert get_pii_for_role("support", history) == expected


def test_analyst_view_tokenizes_pii_with_secret(history):
    def tokenize(text):
        return (
            None if text is None else sha256(f"test-secret{text}".encode()).hexdigest()
        )

    assert get_pii_for_role("analyst", history) == [
        tuple(map(tokenize, person)) for person in NAMES_AND_PHONES
    ]
    with pytest.raises(ValueError, match="secret"):
        build_role_view(history, "analyst", "")


def test_erasure_removes_pii_from_all_files(spark, warehouse, tmp_path):
    def append_changes(*rows):
        cdc_df = create_df(spark, f"{CUSTOMERS.schema}, email string", rows).coalesce(1)
        warehouse.table(CUSTOMERS.bronze_table).append(cdc_df)

    closed_customer = {
        "customer_id": "gone",
        "phone": "PRIVATE phone",
        "email": "PRIVATE address",
    }
    truncated_line = '{"customer_id": "gone", "full_name": "PRIVATE na'
    append_changes(
        customer_change(1, full_name="PRIVATE first name", **closed_customer),
        customer_change(2, full_name="PRIVATE second name", **closed_customer),
        customer_change(None, full_name="PRIVATE name without seq", **closed_customer),
        customer_change(None, customer_id=None, _rescued_data=truncated_line),
        *(
            customer_change(seq, op)
            for seq, op in enumerate(["INSERT", "DELETE", "INSERT"])
        ),
    )
    refresh_customers(warehouse)
    append_changes(
        customer_change(3, "DELETE", full_name="PRIVATE second name", **closed_customer)
    )
    with pytest.raises(StaleTableError):
        erase_closed_customers(warehouse)
    refresh_customers(warehouse)
    publish_views(warehouse, "test-secret")

    assert values(erase_closed_customers(warehouse), "customer_id") == ["gone"]
    assert values(
        warehouse.read(HISTORY), "customer_id", START_COLUMN, "full_name"
    ) == [
        ("ann", 0, "Ann Example"),
        ("ann", 2, "Ann Example"),
        ("gone", 1, None),
        ("gone", 2, None),
    ]
    file_contents = [
        pq.ParquetFile(file).read().to_pylist()
        for file in tmp_path.rglob("part-*.parquet")
    ]
    assert "Ann Example" in str(file_contents) and "PRIVATE" not in str(file_contents)

    versions = [table.version for table in warehouse.tables()]
    erase_closed_customers(warehouse)
    assert [table.version for table in warehouse.tables()] == versions


def apply(warehouse, *rows):
    warehouse.table(CUSTOMERS.bronze_table).append(
        create_df(warehouse.spark, CUSTOMERS, rows)
    )
    warehouse.run_together(
        refresh_customers, refresh_dim_customer, refresh_latest_changes
    )


def test_erased_versions_and_keys_are_stable_after_replay_and_reopening(warehouse):
    tied_changes = [
        customer_change(2, phone="2", city="Loser"),
        customer_change(2, phone="1", city="Winner"),
    ]
    apply(
        warehouse,
        customer_change(1, city="Winner"),
        *tied_changes,
        customer_change(3, "DELETE"),
    )
    keys = values(warehouse.read(DIM_CUSTOMER), "customer_key")
    erase_closed_customers(warehouse)
    apply(
        warehouse,
        customer_change(3, "DELETE"),
        *tied_changes,
        customer_change(4, "INSERT", phone="4"),
    )
    assert values(
        warehouse.read(HISTORY), START_COLUMN, END_COLUMN, "phone", "city"
    ) == [
        (1, 2, None, "Winner"),
        (2, 3, None, "Winner"),
        (4, None, "4", "Lyon"),
    ]
    assert set(keys) < set(values(warehouse.read(DIM_CUSTOMER), "customer_key"))


def test_erasure_fails_when_files_from_previous_run_retain_pii(warehouse):
    apply(warehouse, customer_change(1))
    apply(warehouse, customer_change(2, "DELETE"))
    with pytest.raises(IncompleteErasureError) as exc_info:
        erase_closed_customers(Warehouse(warehouse.spark, warehouse.path))
    tables = {folder.split("/")[-3] for folder in exc_info.value.folders}
    assert tables == {CUSTOMERS.bronze_table, HISTORY, DIM_CUSTOMER, LATEST_CHANGES}
    assert values(warehouse.read(HISTORY), "phone") == [None]


def test_hot_key_handling_writes_no_pii_to_scratch_files(spark_at_scale):
    scratch_dir = Path(urlparse(shared_folder(spark_at_scale)).path)
    existing_paths = set(scratch_dir.iterdir())
    cdc_df = create_df(
        spark_at_scale,
        CUSTOMERS,
        [customer_change(n, phone=f"PRIVATE {n}") for n in range(60)],
    )
    assert len(set(values(customer_history(cdc_df), "phone"))) == 60
    files = [
        file
        for new_dir in set(scratch_dir.iterdir()) - existing_paths
        for file in new_dir.glob("*.parquet")
    ]
    assert files and "PRIVATE" not in str(
        [pq.read_table(file).to_pylist() for file in files]
    )
