"""Withdraw payment files found to be faulty after they were published."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tallyhouse.functions.metrics import TIME_SPAN_COLUMNS
from tallyhouse.operators.incremental import filter_by_keys
from tallyhouse.operators.joins import null_safe_join, union_all
from tallyhouse.plans.gold.refresh import refresh_gold
from tallyhouse.plans.quality.gate import exclude_withheld_files, withhold_files
from tallyhouse.plans.silver.payments import PAYMENTS, QUARANTINE, clean_payments
from tallyhouse.plans.silver.seen_ids import reset_seen_ids
from tallyhouse.sources.feeds import TRANSACTIONS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse


def recall_files(warehouse: Warehouse, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove each `_source_file` from Silver and Gold; return the withdrawn and promoted payments.

    Bronze is unchanged. A withdrawn payment is replaced by its first valid duplicate from another
    file. The recall is recorded first, so later runs never publish the files and an interrupted
    recall can be completed by rerunning it.
    """
    payments = warehouse.table(PAYMENTS)
    quarantine = warehouse.table(QUARANTINE)
    withheld = withhold_files(warehouse, files)
    withdrawn = materialize(filter_by_keys(payments.read(), withheld))
    bronze = warehouse.read(TRANSACTIONS.bronze_table).select(
        *TRANSACTIONS.bronze_columns
    )
    duplicates = filter_by_keys(
        exclude_withheld_files(warehouse, bronze), withdrawn.select("transaction_id")
    )
    # Rows quarantined under stricter rules must not be promoted as replacements.
    candidates = duplicates.subtract(quarantine.read().select(bronze.columns))
    promoted = materialize(clean_payments(candidates))
    if partitions := payments.partitions_of(withdrawn):
        reset_seen_ids(payments)
        payments.replace(
            partitions,
            exclude_withheld_files(warehouse, payments.read(partitions)).unionByName(
                promoted
            ),
        )
    if not filter_by_keys(quarantine.read(), withheld).isEmpty():
        quarantine.overwrite(exclude_withheld_files(warehouse, quarantine.read()))
    refresh_gold(warehouse)
    return withdrawn, promoted


def compute_merchant_corrections(
    withdrawn: DataFrame, promoted: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return withdrawn/promoted counts and old/new metrics per affected merchant and currency."""
    keys = ["merchant_id", "currency"]

    def select_metrics(
        performance: DataFrame, prefix: str, *extra_columns: str
    ) -> DataFrame:
        transaction_count = col("nb_transactions").alias(f"{prefix}_transactions")
        return performance.select(
            *keys,
            transaction_count,
            col("revenue").alias(f"{prefix}_revenue"),
            *extra_columns,
        )

    recall_counts = (
        union_all(
            [withdrawn.withColumn("left", lit(1)), promoted.withColumn("came", lit(1))]
        )
        .groupBy(keys)
        .agg(count("left").alias("n_withdrawn"), count("came").alias("n_promoted"))
    )
    with_old_metrics = null_safe_join(
        recall_counts, select_metrics(before, "old"), keys, "left"
    )
    metric_columns = (
        "old_transactions",
        "new_transactions",
        "old_revenue",
        "new_revenue",
    )
    return null_safe_join(
        with_old_metrics, select_metrics(after, "new", *TIME_SPAN_COLUMNS), keys, "left"
    ).select(*recall_counts.columns, *metric_columns, *TIME_SPAN_COLUMNS)
