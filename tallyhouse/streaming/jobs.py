"""Jobs that replay the exported feeds as streams, stopping and resuming after every delivery."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.gold.figures import DAILY_KPIS
from tallyhouse.plans.silver.customers import HISTORY
from tallyhouse.plans.silver.payments import PAYMENTS, read_payments
from tallyhouse.sources.feeds import CUSTOMERS, TRANSACTIONS, Feed, read_landing_lines
from tallyhouse.sources.replay import (
    LandingReplay,
    compute_delivery_cutoffs,
    replay_rows,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import alerts, customers, enrichment, monitor, payments


def stream_silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the payment stream and return the Silver table, deduplicated by ID.

    Duplicates are dropped no matter how late they arrive; rejected rows are quarantined.
    """
    return _replay(spark, data_dir, payments.stream_payments, TRANSACTIONS).read(
        PAYMENTS
    )


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily KPIs incrementally, accepting payments that are up to four days late.

    Later payments go to a separate table, so that a day's KPIs are final after four days.
    """
    warehouse = _replay(spark, data_dir, payments.stream_daily_figures, TRANSACTIONS)
    return warehouse.read(DAILY_KPIS)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history from out-of-order changes and deletes, sequenced by `seq`.

    A version is valid from `__start_at` to `__end_at`, which is null for the current version.
    """
    return _replay(spark, data_dir, customers.stream_history, CUSTOMERS).read(HISTORY)


def customers_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest state of each open account from the CDC stream.

    Intended for consumers that do not need history. A stale change never reopens a closed account.
    """
    warehouse = _replay(spark, data_dir, customers.stream_latest_state, CUSTOMERS)
    return customers.get_current_customers(warehouse)


def stream_fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streaming payment with its customer version, regardless of arrival order.

    Payments are written without waiting for the customer record, and restated later if needed.
    """
    job = enrichment.stream_enriched_payments
    return _replay(spark, data_dir, job, TRANSACTIONS, CUSTOMERS).read(
        enrichment.ENRICHED
    )


def stream_fraud_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate burst alerts as payments arrive, including for bursts that span deliveries.

    Earlier payments in a burst are flagged together with the payment that completes it.
    """
    warehouse = _replay(spark, data_dir, alerts.stream_burst_alerts, TRANSACTIONS)
    return warehouse.read(alerts.BURST_ALERTS)


def stream_fraud_big_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on newly landed payments whose amounts are outliers against historical baselines.

    The baselines stay fixed, so that a surge in fraud cannot skew them and go undetected.
    """
    warehouse = Warehouse.fresh(spark)
    history = read_payments(spark, data_dir)
    history = materialize(
        history.select("transaction_id", "amount", "currency", "status")
    )
    lines = read_landing_lines(spark, data_dir, TRANSACTIONS)
    for landing_dir in LandingReplay(
        lines, compute_delivery_cutoffs(lines.select("landed_at"))
    ):
        alerts.stream_amount_alerts(warehouse, landing_dir, history)
    return warehouse.read(alerts.AMOUNT_ALERTS)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected and late rows in 24-hour sliding windows, with an alarm above 3% rejected.

    Windows slide every six hours and are emitted while still open, to detect source failures early.
    """
    return _replay(spark, data_dir, monitor.stream_quality, TRANSACTIONS).read(
        monitor.MONITOR
    )


def _replay(
    spark: SparkSession, data_dir: str, job: Callable, *feeds: Feed
) -> Warehouse:
    """Run a streaming job once per delivery. Only persisted state is shared between runs."""
    path = Warehouse.fresh(spark).path
    for streams in replay_rows(*(feed.read(spark, data_dir) for feed in feeds)):
        job(Warehouse(spark, path), *streams)
    return Warehouse(spark, path)
