"""Quality gate that withholds files whose rejection rate is too high to trust any of their rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from tallyhouse.operators.incremental import filter_by_keys, without
from tallyhouse.plans.silver.payments import route_payments
from tallyhouse.plans.silver.validation import classify
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

HELD = "held_transactions"
WITHHELD = "withheld_files"
MAX_REJECTED_PERCENT = 10


def evaluate_files(
    bronze: DataFrame, max_rejected_percent: float = MAX_REJECTED_PERCENT
) -> DataFrame:
    """Count total and rejected rows per source file and flag files over the threshold as `held`."""
    return (
        classify(bronze)
        .groupBy("_source_file")
        .agg(count("*").alias("n_rows"), count_if(~col("is_valid")).alias("n_rejected"))
        .withColumn(
            "held", 100 * col("n_rejected") > max_rejected_percent * col("n_rows")
        )
    )


def withhold_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Record that each `_source_file` must never be published, and return all withheld files."""
    table = warehouse.table(WITHHELD)
    new_files = exclude_withheld_files(warehouse, files.select("_source_file"))
    if not table.version or not new_files.isEmpty():
        table.append(new_files.distinct())
    return table.read()


def exclude_withheld_files(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Filter out rows from withheld files."""
    withheld = warehouse.table(WITHHELD)
    return without(df, withheld.read()) if withheld.version else df


def hold_failed_files(
    warehouse: Warehouse,
    bronze: DataFrame,
    max_rejected_percent: float = MAX_REJECTED_PERCENT,
) -> DataFrame:
    """Withhold failed files, store their rows idempotently and return `evaluate_files` results."""
    gate_results = materialize(evaluate_files(bronze, max_rejected_percent))
    failed_files = gate_results.filter("held").select("_source_file")
    held = warehouse.table(HELD)
    new_files = (
        failed_files.subtract(held.read().select("_source_file"))
        if held.version
        else failed_files
    )
    held.append(filter_by_keys(bronze, new_files))
    withhold_files(warehouse, failed_files)
    return gate_results


def publish_through_gate(
    warehouse: Warehouse,
    bronze: DataFrame,
    max_rejected_percent: float = MAX_REJECTED_PERCENT,
) -> DataFrame:
    """Load passing files into Silver, store held files in full and return a per-file report."""
    gate_results = hold_failed_files(warehouse, bronze, max_rejected_percent)
    eligible_rows = exclude_withheld_files(warehouse, bronze)
    published = route_payments(
        warehouse, classify(eligible_rows), raw=eligible_rows
    ).read()
    counts = published.groupBy("_source_file").agg(count("*").alias("n_published"))
    report = gate_results.join(counts, "_source_file", "left").fillna(
        {"n_published": 0}
    )
    return report.orderBy("_source_file")
