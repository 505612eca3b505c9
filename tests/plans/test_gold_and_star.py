from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr, lit, md5, when

from tallyhouse.operators.checks import IntegrityError
from tallyhouse.plans.gold import figures
from tallyhouse.plans.silver.customers import customer_history
from tallyhouse.plans.silver.merchants import latest_merchants
from tallyhouse.plans.silver.payments import PAYMENTS
from tallyhouse.plans.star import dimensions, layout
from tallyhouse.plans.star.facts import (
    FACTS,
    payment_facts,
    refresh_star,
    require_known_keys,
)
from tallyhouse.plans.star.jobs import fact_layout_gain
from tallyhouse.plans.star.versions import find_affected_payments
from tallyhouse.sources.catalog import BY_DAY_AND_MERCHANT
from tallyhouse.sources.feeds import CUSTOMERS, MERCHANTS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import store_result
from tests.odd_export import make_edge_case_tables, write_export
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


def test_revenue_sums_successful_payments_per_currency(spark):
    rows = [
        payment("a", amount="10"),
        payment("late", amount="5.01", _ingested_at=timestamp_at(days=20)),
        payment("b", status="FAILED"),
        payment("c", status="PENDING", currency=None),
    ]
    assert values(
        figures.compute_daily_metrics(create_silver_df(spark, rows), "channel")
    ) == [
        (date(2025, 12, 1), "APP", None, 1, 0, 0, None, None, 0.0),
        (date(2025, 12, 1), "APP", "EUR", 3, 2, 1, Decimal("15.01"), 7.505, 0.3333),
    ]


def test_revenue_includes_unknown_and_unnamed_merchants(spark):
    merchant_ids = ("nameless", "shop", "unknown")
    payments = create_silver_df(
        spark,
        [payment(merchant_id, merchant_id=merchant_id) for merchant_id in merchant_ids],
    )
    records = [merchant(), merchant("nameless", merchant_name=None), merchant("idle")]
    merchants = latest_merchants(create_df(spark, MERCHANTS, records))
    result = figures.merchant_performance(payments, merchants)
    assert values(
        result, "merchant_id", "merchant_name", "is_known_merchant", "revenue"
    ) == [
        ("nameless", "Marchand inconnu", False, 10),
        ("shop", "Corner shop", True, 10),
        ("unknown", "Marchand inconnu", False, 10),
    ]


def test_customer_360_contains_exactly_the_open_accounts(spark):
    payments = create_silver_df(
        spark,
        [
            payment(customer, customer_id=customer)
            for customer in ("ann", "gone", "unknown")
        ],
    )
    cdc_rows = [
        customer_change(1, customer_id=customer) for customer in ("ann", "gone", "idle")
    ]
    cdc_rows.append(customer_change(2, "DELETE", customer_id="gone"))
    view = figures.build_customer_360(
        payments, customer_history(create_df(spark, CUSTOMERS, cdc_rows))
    )
    assert values(view, "customer_id", "nb_transactions") == [
        ("ann", 1),
        ("idle", None),
    ]


def test_facts_reference_customer_version_as_of_event_time(spark):
    cdc_rows = [
        customer_change(1, "INSERT"),
        customer_change(3, city="valid for no time at all"),
        customer_change(4, city="Dakar", changed_at=iso_timestamp_at(days=-5)),
        customer_change(6, "DELETE"),
        customer_change(9, "INSERT"),
    ]
    expected = {
        0: (None, "before_first"),
        1: (1, "exact"),
        3: (4, "exact"),
        6: (None, "after_close"),
        9: (9, "exact"),
    }
    rows = [
        payment(f"{hour}h", event_ts=iso_timestamp_at(hours=hour - 12))
        for hour in expected
    ]
    rows.append(payment("stranger", customer_id="Ann", merchant_id="Shop"))
    customers = dimensions.customer_dimension(create_df(spark, CUSTOMERS, cdc_rows))
    merchants = dimensions.merchant_dimension(create_df(spark, MERCHANTS, [merchant()]))
    facts = materialize(
        payment_facts(create_silver_df(spark, rows), customers, merchants)
    )

    columns = (
        "transaction_id",
        "customer_start_at",
        "version_match",
        "dim_merchant_id",
    )
    assert values(facts, *columns) == [
        *((f"{hour}h", *match, "shop") for hour, match in expected.items()),
        ("stranger", None, "unknown_customer", "M-UNKNOWN"),
    ]
    surrogate_keys = dict(values(customers, "__start_at", "customer_key"))
    for start, key in values(facts, "customer_start_at", "customer_key"):
        assert key == surrogate_keys.get(start)


def test_customer_update_affects_only_payments_from_its_effective_time(
    spark, warehouse
):
    def apply_changes(*rows):
        warehouse.table(CUSTOMERS.bronze_table).append(
            create_df(spark, CUSTOMERS, rows)
        )
        return dimensions.refresh_dim_customer(warehouse)

    version = apply_changes(
        *(
            customer_change(2, customer_id=customer)
            for customer in ("moved", "idle", "retold")
        )
    ).version
    customers = apply_changes(
        customer_change(6, customer_id="moved", city="Dakar"),
        customer_change(6, customer_id="idle"),
        customer_change(2, customer_id="retold", city="Dakar"),
        customer_change(6, customer_id="new"),
    )
    customer_ids = ("idle", "moved", "new", "retold")
    rows = [
        (customer, hour, timestamp_at(hours=hour - 12))
        for customer in customer_ids
        for hour in (1, 5, 6)
    ]
    facts = create_df(spark, "customer_id string, hour int, event_ts timestamp", rows)
    match = when(col("customer_id") == "new", "unknown_customer").otherwise("exact")
    facts = facts.withColumn("version_match", match)
    assert values(
        find_affected_payments(facts, customers.changes_since(version)),
        "customer_id",
        "hour",
    ) == [
        ("moved", 6),
        *(("new", hour) for hour in (1, 5, 6)),
        *(("retold", hour) for hour in (5, 6)),
    ]


def test_restatement_rewrites_only_affected_partitions(spark, warehouse):
    rows = [
        payment(f"day{day}", event_ts=iso_timestamp_at(days=day)) for day in (-2, -1, 0)
    ]
    warehouse.table(PAYMENTS).append(create_silver_df(spark, rows))
    warehouse.table(MERCHANTS.bronze_table).append(
        create_df(spark, MERCHANTS, [merchant()])
    )
    files_per_run = []
    for row in customer_change(
        1, changed_at=iso_timestamp_at(days=-9)
    ), customer_change(2, city="Dakar"):
        warehouse.table(CUSTOMERS.bronze_table).append(
            create_df(spark, CUSTOMERS, [row])
        )
        files_per_run.append(set(refresh_star(warehouse).read().inputFiles()))
    assert values(warehouse.read(FACTS), "customer_start_at") == [1, 1, 2]
    assert {path.split("/")[-2] for path in files_per_run[0] ^ files_per_run[1]} == {
        "date_key=20251201"
    }


def test_foreign_key_check_rejects_orphans_and_allows_nulls(spark, warehouse):
    dimension_data = {
        dimensions.DIM_CUSTOMER: (
            "customer_key long, customer_id string",
            [(1, "ann")],
        ),
        dimensions.DIM_MERCHANT: ("merchant_id string", [("shop",)]),
        dimensions.DIM_DATE: ("date_key int", [(2,)]),
    }
    for name, schema_and_rows in dimension_data.items():
        warehouse.table(name).append(create_df(spark, *schema_and_rows))
    schema = "customer_key long, dim_merchant_id string, date_key int"
    facts = create_df(
        spark, schema, [(None, "shop", 2), (1, "shop", 2), (2, "stall", 1)]
    )
    with pytest.raises(IntegrityError, match="dimension: 3"):
        require_known_keys(warehouse, facts)


def test_surrogate_keys_are_stable_when_versions_are_added(spark):
    def get_version_keys(cdc_rows):
        versions = dimensions.customer_dimension(create_df(spark, CUSTOMERS, cdc_rows))
        return set(values(versions, "customer_id", "__start_at", "customer_key"))

    all_keys = get_version_keys(
        [
            customer_change(1, city="Dakar"),
            customer_change(2),
            customer_change(2, customer_id="abe"),
        ]
    )
    assert get_version_keys([customer_change(2)]) < all_keys
    assert len({key for *_, key in all_keys}) == 3


def test_date_dimension_has_no_gaps_and_uses_iso_weeks(spark):
    days = ("2025-12-28", "2025-12-30")
    rows = [
        payment(day, event_ts=day, _ingested_at=timestamp_at(days=40)) for day in days
    ]
    dim_date = dimensions.date_dimension(create_silver_df(spark, rows))
    assert values(
        dim_date, "date_key", "iso_year", "iso_week", "iso_weekday", "is_weekend"
    ) == [
        (20251228, 2025, 52, 7, True),
        (20251229, 2026, 1, 1, False),
        (20251230, 2026, 1, 2, False),
    ]
    assert dimensions.date_dimension(create_silver_df(spark, [])).isEmpty()


def test_clustering_preserves_rows_and_enables_data_skipping(spark):
    unclustered = materialize(
        spark.range(40_000, numPartitions=8).select(
            md5(col("id").cast("string")).alias("transaction_id"),
            (20251201 + col("id") % 10).cast("int").alias("date_key"),
            (col("id") % 37).cast("string").alias("merchant_id"),
            *map(
                expr, ["'exact' AS version_match", "'EUR' AS currency", "id AS amount"]
            ),
            lit("known").alias("dim_merchant_id"),
        )
    )
    clustered = store_result(
        FACTS, unclustered, layout=replace(BY_DAY_AND_MERCHANT, row_group_bytes=10_000)
    )
    assert values(clustered, *unclustered.columns) == values(unclustered)

    queries = {
        "day": {"date_key": (20251203, 20251203)},
        "merchant": {"merchant_id": ("7", "7")},
    }
    day_stats, merchant_stats = layout.compare_layouts(
        unclustered, clustered, queries, repeats=1
    ).collect()
    assert day_stats.plain_files == 8 and day_stats.clustered_files <= 2
    assert day_stats.share_of_bytes_saved > 0.8
    assert (
        merchant_stats.plain_rows == 40_000 and merchant_stats.share_of_rows_saved > 0.8
    )


def test_layout_report_covers_all_benchmark_queries(spark, tmp_path):
    report = fact_layout_gain(spark, write_export(tmp_path, make_edge_case_tables()))
    bytes_scanned = dict(values(report, "probe", "clustered_bytes"))
    assert bytes_scanned.keys() == layout.BENCHMARK_QUERIES.keys()
    assert (
        bytes_scanned["all"] >= bytes_scanned["week"] >= bytes_scanned["merchant_week"]
    )
