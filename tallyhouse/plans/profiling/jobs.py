"""Jobs that profile the raw feeds without modifying any table."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.bronze.ingest import read_landing_files
from tallyhouse.plans.profiling import profiles
from tallyhouse.plans.profiling.exploration import build_previews, summarize_sources
from tallyhouse.session import run_together
from tallyhouse.sources.feeds import (
    CUSTOMERS,
    FEEDS,
    MERCHANTS,
    TRANSACTIONS,
    Feed,
    read_landing_lines,
)
from tallyhouse.sources.replay import restore_landing
from tallyhouse.sources.scratch import materialize, new_folder

logger = logging.getLogger(__name__)


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate transaction ids and whether their payloads match.

    Exact duplicates are safe to drop; for conflicting ones it matters which row is kept.
    """
    return profiles.find_duplicate_ids(TRANSACTIONS.read(spark, data_dir))


def profile_bad_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw payments whose amount is missing or contains a comma.

    A plain cast would return null for both, although most amounts with a comma can be parsed.
    """
    return profiles.find_bad_amounts(TRANSACTIONS.read(spark, data_dir))


def profile_future_ts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw payments whose event time is after their ingestion time, and by how much.

    Distinguishes clock skew, which validation tolerates, from invalid timestamps.
    """
    return profiles.find_future_timestamps(TRANSACTIONS.read(spark, data_dir))


def profile_unknown_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report merchant ids referenced by payments but missing from the merchant feed.

    An inner join with the merchants would silently drop these payments.
    """
    merchants = MERCHANTS.read(spark, data_dir)
    return profiles.find_unknown_merchants(
        TRANSACTIONS.read(spark, data_dir), merchants
    )


def profile_orphan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer ids that are referenced by payments but have no INSERT in the CDC feed.

    `has_other_changes` distinguishes a missing INSERT from a customer with no CDC events at all.
    """
    changes = CUSTOMERS.read(spark, data_dir)
    return profiles.find_orphan_customers(TRANSACTIONS.read(spark, data_dir), changes)


def profile_cdc_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per customer, whether change timestamps follow sequence number order.

    Where they don't, ordering by timestamp would produce an incorrect history.
    """
    return profiles.summarize_change_order(CUSTOMERS.read(spark, data_dir))


def profile_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-number summary of raw amounts to show the extent of outliers.

    Quantiles are exact and are reported both overall and per currency.
    """
    return profiles.summarize_amounts(TRANSACTIONS.read(spark, data_dir))


def profile_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw payments by status and flag unexpected values.

    This surfaces a new status before its rows accumulate in quarantine.
    """
    return profiles.count_by_status(TRANSACTIONS.read(spark, data_dir))


def file_ts_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each payment file's event time range and whether it overlaps earlier files.

    Overlaps indicate late-arriving data: a day can be incomplete after its own files have landed.
    """
    return profiles.get_file_time_ranges(TRANSACTIONS.read(spark, data_dir)).orderBy(
        "_source_file"
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types in the landing files, and the file where each first appears.

    Shows when the source added a field or changed a type without notice.
    """
    fields = profiles.profile_fields(read_landing_lines(spark, data_dir, *FEEDS))
    return fields.orderBy("folder", "first_file", "field_name", "json_type")


def source_exploration(
    spark: SparkSession, data_dir: str, preview_dir: str | None = None
) -> DataFrame:
    """Return a single row of anomaly counts over all source data, ingested or not.

    Writes JSON previews of the payments and changes under `preview_dir` (by default a new folder in
    the shared directory) and registers them as temp views `payments_preview` and `changes_preview`.
    """
    landing_dir = restore_landing(spark, data_dir, *FEEDS)

    def read_all_rows(feed: Feed) -> DataFrame:
        return feed.read(spark, data_dir).union(
            materialize(read_landing_files(spark, landing_dir, feed))
        )

    payments, changes, merchants = run_together(
        spark, *(partial(read_all_rows, feed) for feed in FEEDS)
    )
    preview_dir = preview_dir or new_folder(spark, "previews")
    for name, preview in build_previews(payments, changes).items():
        preview.write.json(f"{preview_dir}/{name}")
        preview.createOrReplaceTempView(f"{name}_preview")
    logger.info("wrote the previews to %s", preview_dir)
    return summarize_sources(payments, changes, merchants)
