"""Reconciliation checks for row counts and revenue between consecutive layers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, every, isnotnull, lit, when

from tallyhouse.functions.hashing import null_safe_hash
from tallyhouse.functions.json_lines import is_blank
from tallyhouse.functions.metrics import is_success, money_or_zero
from tallyhouse.operators.checks import require_no_violations
from tallyhouse.operators.history import END_COLUMN
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.plans.gold import figures
from tallyhouse.plans.quality.repair import normalize_formatting
from tallyhouse.plans.silver.customers import HISTORY
from tallyhouse.plans.silver.payments import (
    PAYMENTS,
    QUARANTINE,
    get_valid_rows,
    require_unique_ids,
)
from tallyhouse.plans.silver.validation import classify
from tallyhouse.sources.feeds import FEEDS, PAYMENT_FIELDS, Feed
from tallyhouse.sources.landing import LINE, read_lines
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

REVENUE_TABLES = {
    "daily": figures.DAILY_KPIS,
    "merchant": figures.MERCHANT_PERFORMANCE,
    "customer": figures.CUSTOMER_360,
}

# Conditions that reconcile each Gold table's revenue with Silver.
REVENUE_CHECKS = {
    "daily_revenue": "daily_revenue = silver_revenue",
    "merchant_revenue": "merchant_revenue = silver_revenue",
    "customer_revenue": "customer_revenue + closed_revenue + unknown_revenue = silver_revenue",
}


def bronze_per_file(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Count the total and rescued Bronze rows for each ingested file of the feed."""
    bronze = warehouse.read(feed.bronze_table)
    return aggregate_per_file(
        bronze, n_bronze=F.count("*"), n_rescued=F.count("_rescued_data")
    )


def reconcile_raw_to_bronze(
    warehouse: Warehouse,
    landing_dir: str,
    bronze_counts: Mapping[Feed, DataFrame] | None = None,
) -> DataFrame:
    """Compare line and Bronze row counts per landed file, marking it ok, missing or mismatch.

    Pass `bronze_counts` to reuse a precomputed `bronze_per_file` result for each feed.
    """

    def get_file_counts(feed: Feed) -> DataFrame:
        lines = read_lines(warehouse.spark, landing_dir, feed)
        return combine_file_counts(
            aggregate_per_file(
                lines, n_lines=F.count("*"), n_blank=count_if(is_blank(LINE))
            ),
            bronze_counts[feed] if bronze_counts else bronze_per_file(warehouse, feed),
        ).select(lit(feed.folder).alias("folder"), "*")

    verdict = (
        when(col("n_bronze") == col("n_lines") - col("n_blank"), "ok")
        .when(col("n_bronze") == 0, "missing")
        .otherwise("mismatch")
    )
    files = union_all(map(get_file_counts, FEEDS)).withColumnRenamed(
        "_source_file", "file_name"
    )
    return files.withColumn("verdict", verdict)


def reconcile_bronze_to_silver(warehouse: Warehouse, bronze: DataFrame) -> DataFrame:
    """Count the loaded, quarantined and duplicate rows for each source file.

    A duplicate is a valid row that was dropped in favor of another with the same id. Duplicates
    are counted independently rather than derived by subtraction, which would make the check always
    pass. Raises if a file's counts do not add up to its Bronze row count.
    """
    payments = warehouse.read(PAYMENTS)
    quarantine = warehouse.read(QUARANTINE)
    require_unique_ids(payments)

    def to_signed_counts(rows: DataFrame, sign: int) -> DataFrame:
        row_hash = null_safe_hash(PAYMENT_FIELDS).alias("content")
        return rows.select(
            "transaction_id", "_source_file", row_hash, lit(sign).alias("copies")
        )

    # Repairable rows count as valid only after a replay has released them from quarantine.
    valid, repairable = (
        get_valid_rows(classify(normalize_formatting(rows)))
        for rows in (bronze, quarantine)
    )
    dropped = materialize(
        union_all(
            [
                to_signed_counts(valid, 1),
                to_signed_counts(repairable, -1),
                to_signed_counts(payments, -1),
            ]
        )
        .groupBy("transaction_id", "_source_file", "content")
        .agg(F.sum("copies").alias("copies"))
        .filter("copies > 0")
    )
    stored_hashes = payments.select(
        "transaction_id", null_safe_hash(PAYMENT_FIELDS).alias("kept")
    )
    report = materialize(
        combine_file_counts(
            aggregate_per_file(bronze, n_bronze=F.count("*")),
            aggregate_per_file(payments, n_silver=F.count("*")),
            aggregate_per_file(quarantine, n_quarantined=F.count("*")),
            aggregate_per_file(
                lookup(dropped, stored_hashes, ["transaction_id"], "inner"),
                n_duplicates=F.sum("copies"),
                n_conflicting=F.sum(when(col("content") != col("kept"), col("copies"))),
            ),
        )
    )
    unbalanced = report.filter("n_bronze != n_silver + n_quarantined + n_duplicates")
    require_no_violations({"files that do not balance": unbalanced})
    return report


def reconcile_gold_to_silver(warehouse: Warehouse) -> DataFrame:
    """Return the `revenue_per_layer` report, raising if any currency fails to reconcile."""
    report = materialize(revenue_per_layer(warehouse).drop("in_silver"))
    unbalanced = report.filter(f"NOT ({' AND '.join(REVENUE_CHECKS.values())})")
    require_no_violations({"currencies that do not balance": unbalanced})
    return report


def silver_revenue(warehouse: Warehouse) -> DataFrame:
    """Sum `silver` revenue per currency, with subtotals for `closed` and `unknown` accounts."""
    payments = warehouse.read(PAYMENTS)
    customer_revenue = payments.groupBy("customer_id", "currency").agg(
        F.sum(when(is_success(), col("amount"))).alias("revenue")
    )
    accounts = warehouse.read(HISTORY).groupBy("customer_id")
    accounts = accounts.agg(every(col(END_COLUMN).isNotNull()).alias("is_closed"))
    revenue = col("revenue")
    is_closed = col("is_closed")
    return (
        customer_revenue.join(accounts, "customer_id", "left")
        .groupBy("currency")
        .agg(
            F.sum(revenue).alias("silver"),
            F.sum(when(is_closed, revenue)).alias("closed"),
            F.sum(when(is_closed.isNull(), revenue)).alias("unknown"),
        )
    )


def revenue_per_layer(
    warehouse: Warehouse, silver: DataFrame | None = None
) -> DataFrame:
    """Return revenue per currency in Silver and each stored Gold table, with an `in_silver` flag.

    The customer view excludes closed and unknown customers, so their revenue is reported
    separately. Pass `silver` to reuse a precomputed `silver_revenue` result.
    """
    silver = (silver or silver_revenue(warehouse)).withColumns(
        {"has_payments": lit(True), "in_silver": lit(True)}
    )
    has_payments = isnotnull("nb_transactions").alias("has_payments")
    gold = [
        warehouse.read(name).select(
            "currency", has_payments, col("revenue").alias(column)
        )
        for column, name in REVENUE_TABLES.items()
    ]
    revenue_columns = ("silver", *REVENUE_TABLES, "closed", "unknown")
    return (
        union_all([silver, *gold])
        .filter("has_payments")
        .groupBy("currency")
        .agg(
            *(
                money_or_zero(F.sum(column)).alias(f"{column}_revenue")
                for column in revenue_columns
            ),
            (F.count("in_silver") > 0).alias("in_silver"),
        )
    )


def aggregate_per_file(rows: DataFrame, **counts: Column) -> DataFrame:
    return rows.groupBy("_source_file").agg(
        *(count.alias(name) for name, count in counts.items())
    )


def combine_file_counts(*counts: DataFrame) -> DataFrame:
    """Combine the counts into one row per file, filling missing counts with 0."""
    merged = union_all(counts)
    return aggregate_per_file(
        merged, **{name: F.sum(name) for name in merged.columns[1:]}
    ).fillna(0)
