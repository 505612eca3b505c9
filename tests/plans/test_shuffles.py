"""Large loads and updates shuffle only the rows that need to be joined or deduplicated."""

from pathlib import Path

import pytest

from tallyhouse.operators import joins, peaks
from tallyhouse.operators.skew import HOT_KEY_ROWS_SETTING
from tallyhouse.operators.slices import SliceBoundaries
from tallyhouse.plans.bronze.ingest import ingest, load_export
from tallyhouse.plans.fraud import refresh
from tallyhouse.plans.fraud.features import build_point_in_time_features
from tallyhouse.plans.fraud.rules import BurstRule
from tallyhouse.plans.gold.refresh import refresh_customer_360
from tallyhouse.plans.lakehouse import audit
from tallyhouse.plans.privacy import erasure
from tallyhouse.plans.silver import payments, seen_ids
from tallyhouse.plans.silver.customers import refresh_customers
from tallyhouse.plans.silver.payments import PAYMENTS
from tallyhouse.plans.silver.validation import classify
from tallyhouse.plans.star import versions
from tallyhouse.plans.star.dimensions import refresh_dim_customer
from tallyhouse.plans.star.facts import refresh_star
from tallyhouse.plans.star.jobs import fact_transactions
from tallyhouse.sources import replay
from tallyhouse.sources.feeds import CUSTOMERS, MERCHANTS, TRANSACTIONS
from tallyhouse.sources.landing import LINE, read_lines
from tallyhouse.sources.replay import LandingReplay
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse
from tests.odd_export import SCHEMAS, write_export
from tests.rows import (
    as_line,
    timestamp_at,
    customer_change,
    create_df,
    iso_timestamp_at,
    write_landing_file,
    merchant,
    payment,
    create_silver_df,
    values,
)

# Synthetic test data: one payment per customer, plus an earlier duplicate of one payment.
MANY = [payment(f"t{i}", customer_id=f"c{i}") for i in range(300)]
INITIAL_CUSTOMER_CHANGES = [
    customer_change(1, customer_id=row["customer_id"]) for row in MANY
]
EARLIER_DUPLICATE = payment(
    "t1", customer_id="c1", amount="7", _ingested_at=timestamp_at(hours=1)
)


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with a low hot-key threshold, so a few hundred rows count as large."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, 100)
    return session


@pytest.fixture
def warehouse(session, tmp_path):
    return Warehouse(session, str(tmp_path / "warehouse"))


@pytest.fixture
def deliver(session, warehouse):
    return lambda feed, rows: warehouse.table(feed.bronze_table).append(
        create_df(session, feed, rows)
    )


@pytest.fixture
def rows_reaching(monkeypatch):
    """Return a helper that spies on a shuffle step and records each call's input row count."""

    def spy_on(module, name):
        row_counts, original = [], getattr(module, name)

        def record_row_count(df, *args):
            row_counts.append(df.count())
            return original(df, *args)

        monkeypatch.setattr(module, name, record_row_count)
        return row_counts

    return spy_on


def test_initial_load_shuffles_only_duplicate_ids(
    session, warehouse, deliver, rows_reaching
):
    rows = [
        *MANY,
        EARLIER_DUPLICATE,
        payment("t2", status=None, _ingested_at=timestamp_at(hours=1)),
    ]
    expected = values(create_silver_df(session, rows))
    deliver(TRANSACTIONS, rows)
    shuffled_counts = rows_reaching(payments, "first_copies")
    assert values(payments.refresh_payments(warehouse).read()) == expected
    assert shuffled_counts == [3]


def test_restating_a_day_shuffles_only_affected_facts(
    session, warehouse, deliver, rows_reaching
):
    warehouse.table(PAYMENTS).append(create_silver_df(session, MANY))
    deliver(MERCHANTS, [merchant()])
    deliver(CUSTOMERS, INITIAL_CUSTOMER_CHANGES)
    refresh_star(warehouse)
    deliver(CUSTOMERS, [customer_change(2, customer_id="c1", city="Dakar")])
    shuffled_counts = rows_reaching(versions, "without")
    assert values(refresh_star(warehouse).read(), "customer_start_at") == [1] * 299 + [
        2
    ]
    assert shuffled_counts == [1]


def test_audit_shuffles_only_duplicate_ids(session, warehouse, deliver, rows_reaching):
    deliver(TRANSACTIONS, [*MANY, EARLIER_DUPLICATE])
    table = payments.refresh_payments(warehouse)
    shuffled_counts = rows_reaching(payments, "first_copies")
    assert values(audit._check_row_routing(warehouse), "holds") == [True]
    assert shuffled_counts == [2]
    table.append(create_silver_df(session, [EARLIER_DUPLICATE]))
    assert values(audit._check_unique_ids(warehouse), "holds") == [False] + [True] * 299


def test_customer_changes_do_not_shuffle_earlier_payments(
    session, warehouse, deliver, rows_reaching
):
    deliver(CUSTOMERS, INITIAL_CUSTOMER_CHANGES)
    initial_version = refresh_dim_customer(warehouse).version
    city_changes = [
        customer_change(20, customer_id=row["customer_id"], city="Dakar")
        for row in MANY
    ]
    deliver(
        CUSTOMERS, [*city_changes, customer_change(5, customer_id="c1", city="Nice")]
    )
    changes = refresh_dim_customer(warehouse).changes_since(initial_version)
    stored_df = create_silver_df(session, MANY).selectExpr(
        "*", "'exact' AS version_match"
    )
    shuffled_counts = rows_reaching(versions, "lookup")
    assert values(
        versions.find_affected_payments(stored_df, changes), "transaction_id"
    ) == ["t1"]
    assert shuffled_counts == [1]


def test_erasure_shuffles_only_closed_accounts(warehouse, deliver, rows_reaching):
    change_log = deliver(
        CUSTOMERS,
        [*INITIAL_CUSTOMER_CHANGES, customer_change(2, "DELETE", customer_id="c1")],
    )
    shuffled_counts = rows_reaching(erasure, "flag_known")
    erasure.erase_closed_customers(warehouse)
    assert values(change_log.read().filter("phone IS NULL"), "customer_id") == [
        "c1",
        "c1",
    ]
    assert change_log.read().count() == 301
    assert set(shuffled_counts) == {2}


def test_low_activity_customers_are_not_joined_to_peak_periods(session, rows_reaching):
    burst = [payment(f"b{i}", event_ts=iso_timestamp_at(seconds=i)) for i in range(10)]
    shuffled_counts = rows_reaching(peaks, "lookup")
    assert (
        values(BurstRule().flag(create_silver_df(session, MANY + burst)), "n_burst")
        == [10] * 10
    )
    assert set(shuffled_counts) == {10}


def test_strict_rules_shuffle_only_unknown_merchants(session, rows_reaching):
    unmatched_rows = [
        payment("nameless", merchant_id=None),
        payment("stray", merchant_id="stall"),
    ]
    bronze_df = create_df(session, TRANSACTIONS, MANY + unmatched_rows)
    known_merchants = [merchant()]
    shuffled_counts = rows_reaching(joins, "lookup")
    classified_df = classify(
        bronze_df, known_merchants=create_df(session, MERCHANTS, known_merchants)
    )
    assert values(classified_df.filter("NOT is_valid"), "transaction_id") == [
        "nameless",
        "stray",
    ]
    assert classified_df.count() == 302
    assert shuffled_counts == [2]


def test_star_schema_from_export_sorts_only_duplicate_ids(
    session, tmp_path, rows_reaching
):
    tables = {
        TRANSACTIONS.export: [*MANY, EARLIER_DUPLICATE],
        CUSTOMERS.export: INITIAL_CUSTOMER_CHANGES,
    }
    shuffled_counts = rows_reaching(payments, "first_copies")
    facts_df = fact_transactions(session, write_export(tmp_path, tables))
    assert values(facts_df, "amount") == [7] + [10] * 299
    assert shuffled_counts == [2]


def test_features_slice_only_hot_keys(session, monkeypatch):
    hot_key_rows = [
        payment(f"h{i}", event_ts=iso_timestamp_at(seconds=i)) for i in range(150)
    ]
    sliced_dfs = []
    original = SliceBoundaries.with_slice
    monkeypatch.setattr(
        SliceBoundaries,
        "with_slice",
        lambda *args: sliced_dfs.append(args[1]) or original(*args),
    )
    features_df = build_point_in_time_features(
        create_silver_df(session, MANY + hot_key_rows)
    )
    assert values(features_df, "n_prev_1h") == [0] * 300 + list(range(150))
    assert values(sliced_dfs[0], "customer_id") == ["ann"] * 150


def test_export_load_shuffles_only_duplicate_ids(warehouse, tmp_path, rows_reaching):
    export_dir = write_export(
        tmp_path, {TRANSACTIONS.export: [*MANY, EARLIER_DUPLICATE]}
    )
    shuffled_counts = rows_reaching(payments, "first_copies")
    assert (
        values(payments.absorb_export(warehouse, export_dir).read(), "amount")
        == [7] + [10] * 299
    )
    assert shuffled_counts == [2]


def test_bronze_payments_are_written_without_repartitioning(
    session, warehouse, tmp_path, landing
):
    export_df = create_df(session, TRANSACTIONS, MANY).repartition(2)
    export_df.write.parquet(str(tmp_path / f"{TRANSACTIONS.export}.parquet"))
    load_export(warehouse, str(tmp_path), TRANSACTIONS)
    for name in ("b.json", "c.json"):
        write_landing_file(landing, TRANSACTIONS, name, MANY)
    stored_df = ingest(warehouse, landing, TRANSACTIONS).read()
    assert (stored_df.count(), len(stored_df.inputFiles())) == (900, 4)


def test_rows_spanning_many_days_require_repartitioning(session, warehouse):
    rows = [payment(_ingested_at=timestamp_at(days=i % 30)) for i in range(600)]
    unclustered_df = create_df(session, TRANSACTIONS, rows).repartition(8)
    assert not warehouse.table(TRANSACTIONS.bronze_table).can_take_in_place(
        unclustered_df
    )


def test_replayed_files_are_compressed(session):
    json_lines = sorted(map(as_line, MANY))
    archive_rows = [
        ("a.json", TRANSACTIONS.folder, *line, timestamp_at())
        for line in enumerate(json_lines, 1)
    ]
    replay_dir = LandingReplay(
        create_df(session, SCHEMAS["landing_lines"], archive_rows)
    ).deliver()
    assert values(read_lines(session, replay_dir, TRANSACTIONS), LINE) == json_lines
    part_files = Path(replay_dir.removeprefix("file:")).rglob("part-*")
    assert (
        0
        < sum(path.stat().st_size for path in part_files)
        < sum(map(len, json_lines)) / 4
    )


def test_large_batch_shuffles_only_duplicates(
    session, warehouse, deliver, rows_reaching
):
    later_duplicate = payment("t2", amount="1", _ingested_at=timestamp_at(days=1))
    batch = [*MANY[100:], MANY[-1], EARLIER_DUPLICATE, later_duplicate]
    expected = values(create_silver_df(session, MANY[:100] + batch))
    deliver(TRANSACTIONS, MANY[:100])
    payments.refresh_payments(warehouse)
    deliver(TRANSACTIONS, batch)
    shuffled_counts = rows_reaching(payments, "first_copies")
    assert values(payments.refresh_payments(warehouse).read()) == expected
    assert shuffled_counts == [2, 2]


def test_burst_refresh_joins_only_burst_payments(session, warehouse, rows_reaching):
    burst = [payment(f"b{i}", event_ts=iso_timestamp_at(seconds=i)) for i in range(10)]
    derivation = refresh.burst_payments_derivation(
        BurstRule(), ["transaction_id", "customer_id", "event_ts"]
    )
    shuffled_counts = rows_reaching(refresh, "lookup")
    for batch in burst[:9], MANY + burst[9:]:
        warehouse.table(PAYMENTS).append(create_silver_df(session, batch))
        table = derivation.refresh(warehouse, "members", [PAYMENTS])
    assert values(table.read(), "customer_id") == ["ann"] * 10
    assert max(shuffled_counts) == 10


def test_large_id_index_is_built_without_shuffle(session, warehouse, monkeypatch):
    monkeypatch.setattr(seen_ids, "MIN_ROWS_PER_FILE", 10)
    table = warehouse.table(PAYMENTS)
    for batch in MANY[:150], MANY[150:]:
        table.append(create_silver_df(session, batch))
    incoming_df = create_df(
        session, "transaction_id string", [("t1",), ("t299",), ("new",)]
    )
    assert values(
        seen_ids.find_stored_duplicates(table, incoming_df), "transaction_id"
    ) == ["t1", "t299"]
    # Each of the two scan tasks writes one file to each of the eight buckets.
    assert len(table.folder.glob("ids/*/part-*")) == 2 * 8


def test_write_without_shuffle_sorts_one_small_split_per_task(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, 100)
    # Each tiny file counts as 16 MB, so the default split size would pack all four into one task.
    session.conf.set("spark.sql.files.openCostInBytes", "16m")
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    export_df = create_df(session, TRANSACTIONS, MANY).repartition(4)
    export_df.write.parquet(str(tmp_path / f"{TRANSACTIONS.export}.parquet"))
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    stored_df = payments.absorb_export(warehouse, str(tmp_path)).read()
    assert (stored_df.count(), len(stored_df.inputFiles())) == (300, 4)
    assert session.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_change_to_closed_version_does_not_rewrite_customer_360(
    session, warehouse, deliver
):
    warehouse.table(PAYMENTS).append(create_silver_df(session, [payment()]))
    snapshots = []
    for changes in [customer_change(1), customer_change(5, city="Nice")], [
        customer_change(3, city="Dakar")
    ]:
        deliver(CUSTOMERS, changes)
        refresh_customers(warehouse)
        snapshots.append(refresh_customer_360(warehouse).read())
    assert values(snapshots[1], "city", "nb_transactions") == [("Nice", 1)]
    assert snapshots[1].inputFiles() == snapshots[0].inputFiles()


def test_ids_in_many_small_files_are_indexed_without_shuffle(
    session, warehouse, monkeypatch
):
    monkeypatch.setattr(seen_ids, "MIN_ROWS_PER_FILE", 15)
    rows = [
        {**row, "_ingested_at": timestamp_at(days=i % 6)} for i, row in enumerate(MANY)
    ]
    table = warehouse.table(PAYMENTS).append(create_silver_df(session, rows))
    incoming_df = create_df(
        session, "transaction_id string", [("t1",), ("t299",), ("new",)]
    )
    assert values(
        seen_ids.find_stored_duplicates(table, incoming_df), "transaction_id"
    ) == ["t1", "t299"]
    # Two tasks scan the six daily partitions, and each writes to all eight buckets.
    assert len(table.folder.glob("ids/*/part-*")) == 2 * 8


def test_unclustered_load_shuffles_only_duplicates_by_id(
    session, warehouse, rows_reaching
):
    rows = [
        {**row, "_ingested_at": timestamp_at(days=i % 30)} for i, row in enumerate(MANY)
    ]
    rows.append(EARLIER_DUPLICATE)
    expected = values(create_silver_df(session, rows))
    raw_df = materialize(create_df(session, TRANSACTIONS, rows).repartition(8))
    shuffled_counts = rows_reaching(payments, "first_copies")
    stored_df = payments.route_payments(warehouse, classify(raw_df), raw=raw_df).read()
    assert values(stored_df) == expected
    assert (shuffled_counts, len(stored_df.inputFiles())) == ([2], 30)


def test_replay_uses_broadcast_join_for_landing_times(spark, monkeypatch, capsys):
    def lookup_and_explain(*args):
        joined_df = joins.lookup(*args)
        joined_df.explain()
        return joined_df

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    monkeypatch.setattr(replay, "lookup", lookup_and_explain)
    numbered_lines = enumerate(map(as_line, MANY))
    archive_rows = [
        ("a.json", TRANSACTIONS.folder, n, line, timestamp_at(seconds=n))
        for n, line in numbered_lines
    ]
    replay_dir = LandingReplay(
        create_df(session, SCHEMAS["landing_lines"], archive_rows)
    ).deliver()
    assert (
        values(read_lines(session, replay_dir, TRANSACTIONS), "_ingested_at")
        == [timestamp_at()] * 300
    )
    assert "BroadcastHashJoin" in capsys.readouterr().out
