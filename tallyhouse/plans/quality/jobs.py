"""Jobs for data quality metrics, enforcement and reconciliation."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tallyhouse.operators.joins import union_all
from tallyhouse.plans.bronze.ingest import ingest_all
from tallyhouse.plans.gold.refresh import refresh_gold
from tallyhouse.plans.quality import changes, reconcile
from tallyhouse.plans.quality.expectations import METRICS, expectation_metrics
from tallyhouse.plans.quality.gate import publish_through_gate
from tallyhouse.plans.quality.repair import get_rescued_lines, replay_quarantine
from tallyhouse.plans.silver import payments
from tallyhouse.plans.silver.customers import HISTORY, customer_history
from tallyhouse.plans.silver.merchants import MERCHANT_RECORDS, latest_merchants
from tallyhouse.plans.silver.validation import classify, reasons_as_text
from tallyhouse.session import run_together
from tallyhouse.sources.feeds import (
    CUSTOMERS,
    FEEDS,
    MERCHANTS,
    TRANSACTIONS,
    read_landing_lines,
)
from tallyhouse.sources.replay import LandingReplay
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse, store_result

INGESTED_UNTIL = datetime(2026, 1, 11, tzinfo=UTC)


def dq_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw payment with its typed values and rejection reasons (empty if valid).

    No rows are filtered out, so use this to look up why a given row was accepted or rejected.
    """
    return classify(TRANSACTIONS.read(spark, data_dir)).select(
        "transaction_id",
        "_source_file",
        "amount_clean",
        "event_ts_clean",
        isnull("transaction_id").alias("is_malformed"),
        reasons_as_text(),
    )


def dq_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the failure count and action of each of the twelve expectations.

    A spike in a failure rate is the first sign that the source has changed.
    """
    return store_result(
        METRICS, expectation_metrics(*(feed.read(spark, data_dir) for feed in FEEDS))
    )


def dq_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish payments only from files with at most 10% rejected rows, and report on every file.

    Above that threshold even rows that pass validation are suspect, so the whole file is withheld.
    """
    return publish_through_gate(
        Warehouse.fresh(spark), TRANSACTIONS.read(spark, data_dir)
    )


def dq_strict_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate payments, also rejecting comma amounts and unknown merchants; return the quarantine.

    Shows which rows would be rejected if the data contract were strictly enforced.
    """
    bronze = TRANSACTIONS.read(spark, data_dir)
    classified = classify(
        bronze, reject_commas=True, known_merchants=MERCHANTS.read(spark, data_dir)
    )
    warehouse = Warehouse.fresh(spark)
    payments.route_payments(warehouse, classified, raw=bronze)
    return payments.quarantine_report(warehouse.read(payments.QUARANTINE))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix harmless formatting errors in quarantined rows and return the payments added to Silver.

    A payment with a padded status or thousands separators is still legitimate. Existing payments
    are never replaced.
    """
    warehouse = Warehouse.fresh(spark)
    payments.absorb_export(warehouse, data_dir)
    return replay_quarantine(warehouse)


def rescued_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrupt records from all feeds, with their ids and whether each also arrived intact.

    Ids with no intact record need to be requested from the source again.
    """
    return union_all(
        get_rescued_lines(feed.read(spark, data_dir), feed) for feed in FEEDS
    )


def cdc_stale_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-order customer changes. Fails if any of them overwrote a current version.

    `opens_version` indicates whether the change still created a historical version.
    """
    cdc_events = CUSTOMERS.read(spark, data_dir)
    versions = materialize(customer_history(cdc_events))
    changes.validate_current_versions(cdc_events, versions)
    return changes.with_opened_version(changes.find_stale_changes(cdc_events), versions)


def reconcile_raw_bronze(
    spark: SparkSession, data_dir: str, ingested_until: datetime = INGESTED_UNTIL
) -> DataFrame:
    """Ingest files landed before `ingested_until`, deliver the rest, and reconcile all with Bronze.

    Raw lines and Bronze rows are counted independently. Each file is `ok`, `missing` or `mismatch`.
    """
    warehouse = Warehouse.fresh(spark)
    replay = LandingReplay(read_landing_lines(spark, data_dir), [ingested_until])
    ingest_all(warehouse, replay.deliver())
    return reconcile.reconcile_raw_to_bronze(warehouse, replay.deliver()).orderBy(
        "folder", "file_name"
    )


def reconcile_bronze_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify per file that each payment row was loaded, quarantined or dropped as a duplicate.

    Fails if a file's counts do not reconcile. `n_conflicting` counts the duplicates that differ
    from the retained row.
    """
    warehouse = Warehouse.fresh(spark)
    payments.absorb_export(warehouse, data_dir)
    return reconcile.reconcile_bronze_to_silver(
        warehouse, TRANSACTIONS.read(spark, data_dir)
    )


def reconcile_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer changes by ingestion date and by their effect on the history.

    The counts sum to the feed's row count and explain why there are fewer versions than changes.
    """
    return changes.count_change_outcomes(CUSTOMERS.read(spark, data_dir))


def reconcile_gold_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three Gold tables and reconcile their revenue with Silver, per currency.

    Fails unless totals match after including closed and unknown customers, which the customer view
    omits.
    """
    warehouse = Warehouse.fresh(spark)
    merchants = MERCHANTS.read(spark, data_dir)
    cdc_events = CUSTOMERS.read(spark, data_dir)
    silver_payments = payments.read_payments(spark, data_dir)
    run_together(
        spark,
        lambda: warehouse.table(payments.PAYMENTS).overwrite(silver_payments),
        lambda: warehouse.table(MERCHANT_RECORDS).overwrite(
            latest_merchants(merchants)
        ),
        lambda: warehouse.table(HISTORY).overwrite(customer_history(cdc_events)),
    )
    refresh_gold(warehouse)
    return reconcile.reconcile_gold_to_silver(warehouse)
