"""Tests for the bronze layer. The malformed lines in this file are synthetic."""

from dataclasses import replace

import pytest

from tallyhouse.operators.checks import IntegrityError
from tallyhouse.plans.bronze import compaction, ingest
from tallyhouse.plans.quality.reconcile import reconcile_raw_to_bronze
from tallyhouse.sources.feeds import CUSTOMERS, TRANSACTIONS
from tallyhouse.sources.landing import read_lines
from tallyhouse.sources.replay import LandingReplay
from tallyhouse.sources.warehouse import Warehouse
from tests.odd_export import SCHEMAS
from tests.rows import (
    as_line,
    timestamp_at,
    customer_change,
    create_df,
    write_landing_file,
    payment,
    values,
)


def run_ingestion(warehouse, landing, feed=TRANSACTIONS):
    """Ingest with a fresh `Warehouse` to simulate a new process that has only persisted state."""
    return ingest.ingest(Warehouse(warehouse.spark, warehouse.path), landing, feed)


def test_ingests_each_line_exactly_once_with_source_metadata(warehouse, landing):
    write_landing_file(
        landing,
        TRANSACTIONS,
        "a b+c%.json",
        [payment("t1"), payment("t1"), " \t", "", '{"cut'],
    )
    run_ingestion(warehouse, landing)
    write_landing_file(
        landing, TRANSACTIONS, "a month old.json", [payment("t2")], hour=-720
    )
    write_landing_file(
        landing,
        TRANSACTIONS,
        "drafts/nested.json",
        [payment("not in the feed's folder")],
    )
    write_landing_file(
        landing, TRANSACTIONS, "../../source_state/notes.json", [payment("outside raw")]
    )
    version = run_ingestion(warehouse, landing).version

    table = run_ingestion(warehouse, landing)
    assert table.version == version
    columns = ("transaction_id", "_rescued_data", "_source_file", "_ingested_at")
    assert values(table.read(), *columns) == [
        (None, '{"cut', "a b+c%.json", timestamp_at(hours=4)),
        ("t1", None, "a b+c%.json", timestamp_at(hours=4)),
        ("t1", None, "a b+c%.json", timestamp_at(hours=4)),
        ("t2", None, "a month old.json", timestamp_at(hours=-720)),
    ]


def test_strips_byte_order_mark_and_carriage_returns(warehouse, landing):
    lines = [
        f"\N{BYTE ORDER MARK}{as_line(payment('t1'))}\r",
        f"{as_line(payment('t2'))}\r",
    ]
    write_landing_file(landing, TRANSACTIONS, "f.json", lines)
    assert values(run_ingestion(warehouse, landing).read(), "transaction_id") == [
        "t1",
        "t2",
    ]


def test_schema_evolution_adds_columns_and_preserves_unmapped_lines(warehouse, landing):
    invalid_key_line = as_line({**payment("t3"), "Odd Key": 1})
    for i, line in enumerate(
        [payment("t1"), payment("t2", tip={"a": 1}), invalid_key_line]
    ):
        write_landing_file(landing, TRANSACTIONS, f"f{i}.json", [line])
        table = run_ingestion(warehouse, landing)
    assert values(
        table.read(), "transaction_id", "tip", ingest.UNMAPPED_LINE_COLUMN
    ) == [
        ("t1", None, None),
        ("t2", '{"a": 1}', None),
        ("t3", None, invalid_key_line),
    ]


def test_schema_evolution_has_no_column_limit(warehouse, landing):
    feed = replace(TRANSACTIONS, columns=TRANSACTIONS.columns[:-1])
    extra_fields = {f"a{i:04}": i for i in range(1200)}
    write_landing_file(
        landing,
        feed,
        "f.json",
        [payment("t1", **extra_fields), payment("t2", device_os="ios")],
    )
    bronze_df = run_ingestion(warehouse, landing, feed).read()
    assert values(bronze_df, "transaction_id", "a1199", "device_os") == [
        ("t1", "1199", None),
        ("t2", None, "ios"),
    ]


def test_seq_type_mismatch_is_rescued_and_other_columns_are_parsed(warehouse, landing):
    string_seq_line = as_line({**customer_change(7), "seq": "7"})
    write_landing_file(
        landing,
        CUSTOMERS,
        "f.json",
        [string_seq_line, customer_change(None), customer_change(8)],
    )
    bronze_df = run_ingestion(warehouse, landing, CUSTOMERS).read()
    assert values(bronze_df, "seq", "city", "_rescued_data") == [
        (None, "Lyon", None),
        (None, "Lyon", string_seq_line),
        (8, "Lyon", None),
    ]


def test_reconciliation_detects_uningested_and_modified_files(warehouse, landing):
    write_landing_file(landing, TRANSACTIONS, "read.json", [payment(), ""])
    write_landing_file(landing, TRANSACTIONS, "altered.json", [payment()])
    ingest.ingest_all(warehouse, landing)
    write_landing_file(landing, TRANSACTIONS, "altered.json", [payment(), payment()])
    write_landing_file(landing, TRANSACTIONS, "unread.json", [payment()])
    status_by_file = dict(
        values(reconcile_raw_to_bronze(warehouse, landing), "file_name", "verdict")
    )
    assert status_by_file == {
        "read.json": "ok",
        "altered.json": "mismatch",
        "unread.json": "missing",
    }


def test_archived_lines_round_trip_through_landing_replay(spark):
    file_names = ["plain.json", "a b+c%20=é*{1}:_.json"]
    line_texts = [
        "",
        " padded\t",
        '"quoted", \\ 😀',
        "x" * 100_000,
        "\N{BYTE ORDER MARK}{}",
    ]
    lines = [
        (name, TRANSACTIONS.folder, line_no, text, timestamp_at(hours=9 - line_no))
        for name in file_names
        for line_no, text in enumerate(line_texts, 1)
    ]
    landing = LandingReplay(create_df(spark, SCHEMAS["landing_lines"], lines)).deliver()
    expected = sorted(
        (text, name, timestamp_at(hours=4))
        for name in file_names
        for text in line_texts
    )
    assert values(read_lines(spark, landing, TRANSACTIONS)) == expected


@pytest.fixture
def fragmented(spark, warehouse):
    """Create a bronze table with three small files on one day and one on the next.

    Each file contains a duplicate row and a row with a null ID.
    """
    table = warehouse.table(TRANSACTIONS.bronze_table)
    for hour in (1, 2, 3, 30):
        rows = [
            payment(transaction_id, _ingested_at=timestamp_at(hours=hour))
            for transaction_id in ("t", "t", None)
        ]
        table.append(create_df(spark, TRANSACTIONS, rows).coalesce(1))
    return table


def test_compaction_merges_files_per_day_without_emitting_changes(
    warehouse, fragmented
):
    rows = values(fragmented.read())
    version = fragmented.version
    compaction.compact(warehouse, fragmented.name, target_bytes=1)
    assert fragmented.version == version
    compaction.compact(warehouse, fragmented.name)
    assert values(compaction.count_files_per_day(fragmented, "files"), "files") == [
        1,
        1,
    ]
    assert values(fragmented.read()) == rows
    assert fragmented.changes_since(version).touched.isEmpty()


def test_compaction_check_detects_values_swapped_between_columns(spark):
    before_df = create_df(spark, TRANSACTIONS, [payment(currency="X", channel=None)])
    after_df = create_df(spark, TRANSACTIONS, [payment(currency=None, channel="X")])
    with pytest.raises(IntegrityError):
        compaction.require_same_rows(before_df, after_df)
