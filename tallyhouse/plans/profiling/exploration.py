"""Exploratory report that combines the source profiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyhouse.operators.checks import find_duplicate_keys
from tallyhouse.operators.joins import combine_summaries
from tallyhouse.plans.profiling import profiles
from tallyhouse.plans.quality.changes import find_stale_changes

PAYMENT_PREVIEW_ROWS = 20
CHANGE_PREVIEW_ROWS = 50


def summarize_sources(
    payments: DataFrame, changes: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Return a single row counting each anomaly type in the three raw feeds."""
    implausible_dates = profiles.find_future_timestamps(payments).filter(
        "kind = 'absurd'"
    )
    with_device = payments.filter(col("device_os").isNotNull())
    amount_stats = profiles.summarize_amounts(payments).filter("coverage = 'all'")
    return combine_summaries(
        _count("n_lines", payments),
        _count("duplicate_ids", find_duplicate_keys(payments, "transaction_id")),
        _count("bad_amounts", profiles.find_bad_amounts(payments)),
        _count("corrupt_lines", payments.filter(col("_rescued_data").isNotNull())),
        _count("future_dates", implausible_dates),
        _count(
            "unknown_merchants", profiles.find_unknown_merchants(payments, merchants)
        ),
        with_device.agg(F.min("_source_file").alias("first_device_file")),
        _count("stale_changes", find_stale_changes(changes)),
        amount_stats.select(
            col("p75").alias("amount_p75"), col("max_amount").alias("amount_max")
        ),
        _count("bad_statuses", payments.filter(~profiles.has_expected_status())),
        _count("orphan_customers", profiles.find_orphan_customers(payments, changes)),
        _count(
            "overlapping_files",
            profiles.get_file_time_ranges(payments).filter("overlaps_earlier"),
        ),
    )


def build_previews(payments: DataFrame, changes: DataFrame) -> dict[str, DataFrame]:
    """Return samples for manual review: payments, and the first changes by customer and `seq`."""
    return {
        "payments": payments.limit(PAYMENT_PREVIEW_ROWS),
        "changes": changes.orderBy("customer_id", "seq").limit(CHANGE_PREVIEW_ROWS),
    }


def _count(name: str, df: DataFrame) -> DataFrame:
    return df.agg(count("*").alias(name))
