"""Jobs that publish the Gold tables, or refresh them after new files have landed."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import flag_known
from tallyhouse.plans.gold import figures, refresh
from tallyhouse.plans.silver.customers import customer_history
from tallyhouse.plans.silver.layer import process_new_files, bootstrap_from_export
from tallyhouse.plans.silver.merchants import latest_merchants
from tallyhouse.plans.silver.payments import PAYMENTS, read_payments
from tallyhouse.sources.catalog import BY_EVENT_DATE
from tallyhouse.sources.feeds import CUSTOMERS, MERCHANTS, TRANSACTIONS
from tallyhouse.sources.warehouse import Warehouse, store_result


def gold_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish volume, revenue, average basket and failure rate per day, channel and currency.

    These are the core business KPIs. Revenue and average basket include only successful payments,
    and each payment is attributed to its UTC event date.
    """
    payments = read_payments(spark, data_dir)
    return store_result(
        figures.DAILY_KPIS, figures.compute_daily_metrics(payments, "channel")
    )


def agg_merchant_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the standard metrics per day, merchant and currency.

    Late-arriving payments are attributed to their event date. Reports over any period can roll up
    these rows instead of scanning the payments.
    """
    payments = read_payments(spark, data_dir)
    return store_result(
        figures.MERCHANT_DAILY, figures.compute_daily_metrics(payments, "merchant_id")
    )


def gold_merchant_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish lifetime metrics per merchant and currency; unknown merchants are kept and flagged.

    Dropping their payments would make the revenue inconsistent with the daily KPIs.
    """
    merchants = latest_merchants(MERCHANTS.read(spark, data_dir))
    performance = figures.merchant_performance(
        read_payments(spark, data_dir), merchants
    )
    return store_result(figures.MERCHANT_PERFORMANCE, performance)


def gold_customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each current customer's record with their payment metrics per currency.

    Closed and unknown customers are excluded. A customer with no payments gets one row with null
    metrics.
    """
    history = customer_history(CUSTOMERS.read(spark, data_dir))
    customers = figures.build_customer_360(read_payments(spark, data_dir), history)
    return store_result(figures.CUSTOMER_360, customers)


def gold_daily_kpis_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily KPIs after new payments; `refreshed` flags the days that were overwritten.

    The table is partitioned by day, so no other partition is rewritten.
    """
    warehouse = Warehouse.fresh(spark, {figures.DAILY_KPIS: BY_EVENT_DATE})
    landing_dir = bootstrap_from_export(warehouse, data_dir, TRANSACTIONS)
    processed_version = refresh.refresh_daily_kpis(warehouse).absorbed[PAYMENTS]
    (payments,) = process_new_files(warehouse, landing_dir, TRANSACTIONS)
    affected_days = refresh.get_changed_rows(
        payments.changes_since(processed_version)
    ).select(figures.event_date())
    return flag_known(
        refresh.refresh_daily_kpis(warehouse).read(),
        affected_days,
        "event_date",
        "refreshed",
    )


def gold_merchant_performance_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the merchant table after new payments and late or corrected merchant records.

    New payments are added to the stored totals. Rows for unaffected merchants are unchanged.
    """
    warehouse = Warehouse.fresh(spark)
    landing_dir = bootstrap_from_export(warehouse, data_dir, TRANSACTIONS, MERCHANTS)
    refresh.refresh_merchant_performance(warehouse)
    process_new_files(warehouse, landing_dir, TRANSACTIONS, MERCHANTS)
    return refresh.refresh_merchant_performance(warehouse).read()


def gold_customer_360_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the customer view after new payments and opened, changed or closed accounts.

    Rows for closed accounts are deleted. Metrics for a new or reopened account cover all its
    payments, including earlier ones.
    """
    warehouse = Warehouse.fresh(spark)
    landing_dir = bootstrap_from_export(warehouse, data_dir, TRANSACTIONS, CUSTOMERS)
    refresh.refresh_customer_360(warehouse)
    process_new_files(warehouse, landing_dir, TRANSACTIONS, CUSTOMERS)
    return refresh.refresh_customer_360(warehouse).read()
