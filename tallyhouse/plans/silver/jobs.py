"""Jobs that build the Silver tables, or merge newly landed files into them."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.silver.layer import process_new_files, bootstrap_from_export
from tallyhouse.plans.silver.merchants import (
    MERCHANT_RECORDS,
    latest_merchants,
    classify_merge_actions,
)
from tallyhouse.plans.silver.payments import (
    QUARANTINE,
    absorb_export,
    quarantine_report,
    get_rejected_rows,
)
from tallyhouse.plans.silver.validation import classify
from tallyhouse.sources.feeds import CUSTOMERS, MERCHANTS, TRANSACTIONS
from tallyhouse.sources.warehouse import Warehouse, store_result


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the valid, typed payments, one per id; rejected rows go to quarantine.

    The source sends duplicates, sometimes with different values. The earliest ingested valid row
    is kept, so that downstream tables never double-count a payment.
    """
    return absorb_export(Warehouse.fresh(spark), data_dir).read()


def silver_transactions_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return every rejected payment row with all its rejection reasons.

    Raw values and duplicates are preserved so that errors can be reported back to the source.
    """
    rejected = get_rejected_rows(classify(TRANSACTIONS.read(spark, data_dir)))
    return quarantine_report(store_result(QUARANTINE, rejected))


def silver_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the latest record of each merchant.

    A resent record is treated as a correction and fully replaces the previous one.
    """
    merchants = latest_merchants(MERCHANTS.read(spark, data_dir))
    return store_result(MERCHANT_RECORDS, merchants).select(*MERCHANTS.columns)


def silver_transactions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly landed payments into Silver and return the full table.

    Only the new rows are validated, but the result matches a full rebuild.
    """
    warehouse = Warehouse.fresh(spark)
    landing_dir = bootstrap_from_export(warehouse, data_dir, TRANSACTIONS)
    (payments,) = process_new_files(warehouse, landing_dir, TRANSACTIONS)
    return payments.read()


def silver_customers_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply newly landed changes, including late and stale ones, and return the full history.

    Only customers with new changes are rebuilt. A late change can split a closed version, but
    never overwrites a newer one.
    """
    warehouse = Warehouse.fresh(spark)
    landing_dir = bootstrap_from_export(warehouse, data_dir, CUSTOMERS)
    (history,) = process_new_files(warehouse, landing_dir, CUSTOMERS)
    return history.read()


def silver_merchants_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly landed merchant records and return all merchants with their merge action.

    `merge_action` is `inserted`, `updated` or `unchanged`. Merchants are never deleted.
    """
    warehouse = Warehouse.fresh(spark)
    landing_dir = bootstrap_from_export(warehouse, data_dir, MERCHANTS)
    before = warehouse.read(MERCHANT_RECORDS)
    (merchants,) = process_new_files(warehouse, landing_dir, MERCHANTS)
    return classify_merge_actions(before, merchants.read())
