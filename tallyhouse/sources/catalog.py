"""Descriptions and partition layouts of the stored tables.

Payments are partitioned by day, since updates mostly affect recent days. Customer and merchant
tables are hash-partitioned by their key, so updating a key rewrites only one bucket.
"""

from dataclasses import dataclass

from tallyhouse.functions.dates import DAY
from tallyhouse.sources.tables import Layout

BY_INGESTION_DAY = Layout(f"unix_micros(_ingested_at) div {DAY}")
BY_PAYMENT_DAY = Layout(f"unix_micros(event_ts) div {DAY}")
BY_EVENT_DATE = Layout("unix_date(event_date)")
BY_CUSTOMER = Layout("pmod(xxhash64(customer_id), {buckets})")
BY_MERCHANT = Layout("pmod(xxhash64(merchant_id), {buckets})")

# Day filters prune partitions, and merchant filters skip row groups using their statistics. Facts
# with an unknown customer or merchant are clustered together, so a restatement can skip the rest.
# Including the transaction ID spreads a high-volume merchant's day across tasks to limit skew.
BY_DAY_AND_MERCHANT = Layout(
    "date_key",
    (
        "version_match = 'unknown_customer' OR dim_merchant_id = 'M-UNKNOWN'",
        "merchant_id",
        "transaction_id",
    ),
)


@dataclass(frozen=True)
class CatalogEntry:
    """The description and layout used to create a table."""

    description: str = ""
    layout: Layout = Layout()


CATALOG = {
    "bronze_transactions": CatalogEntry(
        "Every payment line as received", BY_INGESTION_DAY
    ),
    "bronze_customers_cdc": CatalogEntry(
        "Every customer change line as received", BY_CUSTOMER
    ),
    "bronze_merchants": CatalogEntry("Every merchant line as received", BY_MERCHANT),
    "silver_transactions": CatalogEntry(
        "Valid, typed payments, one per id", BY_INGESTION_DAY
    ),
    "silver_transactions_quarantine": CatalogEntry(
        "Rejected payment rows with all their reasons"
    ),
    "silver_customers": CatalogEntry(
        "Every version of each customer account", BY_CUSTOMER
    ),
    "silver_customers_set_aside": CatalogEntry(
        "Customer changes without an id or a sequence number"
    ),
    "silver_merchants": CatalogEntry("The latest record of each merchant", BY_MERCHANT),
    "gold_daily_kpis": CatalogEntry("Payment figures per day, channel and currency"),
    "gold_merchant_performance": CatalogEntry(
        "Lifetime figures per merchant and currency", BY_MERCHANT
    ),
    "gold_customer_360": CatalogEntry(
        "Open accounts with their figures per currency", BY_CUSTOMER
    ),
    "customer_totals": CatalogEntry(
        "Lifetime sums of all customer ids, open or not", BY_CUSTOMER
    ),
    "customers_latest_change": CatalogEntry(
        "The deciding change of each customer", BY_CUSTOMER
    ),
    "agg_merchant_daily": CatalogEntry(
        "Payment figures per day, merchant and currency", BY_EVENT_DATE
    ),
    "dim_customer": CatalogEntry(
        "Customer versions with keys and periods of validity", BY_CUSTOMER
    ),
    "dim_merchant": CatalogEntry(
        "Merchants, and one member for all unknown ones", BY_MERCHANT
    ),
    "dim_date": CatalogEntry("The calendar from the first payment to the last"),
    "fact_transactions": CatalogEntry(
        "Payments with their keys into the dimensions", BY_DAY_AND_MERCHANT
    ),
    "enriched_transactions": CatalogEntry(
        "Streamed payments with their customer version", BY_PAYMENT_DAY
    ),
    "fraud_alerts": CatalogEntry("One row per payment and fraud rule that flags it"),
    "fraud_alert_trigger": CatalogEntry(
        "The days and rules whose alerts call for a notification"
    ),
    "fraud_dashboard": CatalogEntry(
        "Money at risk per week, merchant category and currency"
    ),
    "withheld_files": CatalogEntry(
        "Payment files that the gate held or that were recalled"
    ),
    "held_transactions": CatalogEntry("The rows of the files that the gate held"),
    "released_transactions": CatalogEntry(
        "Payments that reached Silver by way of the quarantine"
    ),
    "dq_metrics": CatalogEntry("How often each expectation of the source fails"),
    "file_outcomes": CatalogEntry(
        "What became of each payment file", Layout(sort_by=["_source_file"])
    ),
    "audit_findings": CatalogEntry(
        "The files, ids and currencies that failed the last audit"
    ),
}
