"""The customer, merchant and date dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofmonth,
    explode,
    extract,
    lit,
    month,
    quarter,
    sequence,
    weekday,
    weekofyear,
    xxhash64,
    year,
)

from tallyhouse.functions.dates import date_key, utc_day
from tallyhouse.functions.parsing import parse_time
from tallyhouse.operators.checks import find_duplicate_keys, require_no_violations
from tallyhouse.operators.history import (
    END_COLUMN,
    START_COLUMN,
    find_overlapping_periods,
)
from tallyhouse.operators.incremental import (
    IncrementalTransform,
    AffectedKeys,
    Update,
    filter_by_keys,
)
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.silver.customers import customer_history, change_log_derivation
from tallyhouse.plans.silver.merchants import (
    UNKNOWN_MERCHANT_ID,
    UNKNOWN_MERCHANT_NAME,
    latest_merchants,
)
from tallyhouse.plans.silver.payments import PAYMENTS
from tallyhouse.sources.feeds import CUSTOMERS, MERCHANTS
from tallyhouse.sources.tables import TableChanges, Table
from tallyhouse.sources.warehouse import Warehouse

DIM_CUSTOMER = "dim_customer"
DIM_MERCHANT = "dim_merchant"
DIM_DATE = "dim_date"


def customer_dimension(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer dimension with a surrogate key and validity period per version.

    An unparseable `changed_at` falls back to the ingestion time. The key hashes the customer id
    and the version's first `seq`, so it needs no coordination and is stable across rebuilds.
    """
    effective_time = coalesce(parse_time(col("changed_at")), col("_ingested_at"))
    return customer_history(changes, time=effective_time).select(
        xxhash64("customer_id", START_COLUMN).alias("customer_key"),
        "*",
        col(END_COLUMN).isNull().alias("is_current"),
    )


def merchant_dimension(bronze: DataFrame) -> DataFrame:
    """Build the merchant dimension from each merchant's latest record, plus an unknown member."""
    known = (
        latest_merchants(bronze)
        .filter(col("merchant_id") != UNKNOWN_MERCHANT_ID)
        .select(*MERCHANTS.columns)
        .withColumn("onboarded_at", parse_time(col("onboarded_at")))
    )
    unknown = bronze.sparkSession.range(1, numPartitions=1).select(
        lit(UNKNOWN_MERCHANT_ID).alias("merchant_id"),
        lit(UNKNOWN_MERCHANT_NAME).alias("merchant_name"),
    )
    is_unknown = col("merchant_id") == UNKNOWN_MERCHANT_ID
    return union_all([known, unknown]).withColumn("is_unknown_member", is_unknown)


def date_dimension(payments: DataFrame) -> DataFrame:
    """Build one row per day from the first payment to the last, with Gregorian and ISO fields."""
    return _build_calendar(_payment_days(payments))


def require_sound_versions(dimension: DataFrame) -> None:
    """Raise if a surrogate key is duplicated or a customer's validity periods overlap."""
    overlaps = find_overlapping_periods(
        dimension, "customer_id", "valid_from", "valid_to"
    )
    duplicates = find_duplicate_keys(dimension, "customer_key")
    require_no_violations(
        {
            "customer keys used twice": duplicates,
            "overlapping periods of validity": overlaps,
        }
    )


def refresh_dim_customer(warehouse: Warehouse) -> Table:
    """Rebuild the versions of customers with new changes; retained versions keep their keys."""
    transform = change_log_derivation(customer_dimension, require_sound_versions)
    return transform.refresh(warehouse, DIM_CUSTOMER, [CUSTOMERS.bronze_table])


def refresh_dim_merchant(warehouse: Warehouse) -> Table:
    """Upsert the merchants that have new records."""

    def upsert_merchants(table: Table, bronze: TableChanges) -> Update:
        affected = AffectedKeys.by("merchant_id", bronze.added)
        return affected.upsert(
            table,
            filter_by_keys(
                merchant_dimension(affected.rows_in(bronze.table)), affected.keys
            ),
        )

    transform = IncrementalTransform(merchant_dimension, upsert_merchants)
    return transform.refresh(warehouse, DIM_MERCHANT, [MERCHANTS.bronze_table])


def refresh_dim_date(warehouse: Warehouse) -> Table:
    """Extend the date range to cover new payments. It can shrink only when payments are removed."""

    def update_calendar(table: Table, payments: TableChanges) -> Update:
        days = _payment_days(payments.current)
        if payments.only_added:
            days = _payment_days(payments.added).union(
                table.read().select("calendar_date")
            )
        return table.partitions, _build_calendar(days)

    return IncrementalTransform(date_dimension, update_calendar).refresh(
        warehouse, DIM_DATE, [PAYMENTS]
    )


def _payment_days(payments: DataFrame) -> DataFrame:
    return payments.select(utc_day("event_ts").alias("calendar_date"))


def _build_calendar(days: DataFrame) -> DataFrame:
    day = col("calendar_date")
    date_range = days.agg(sequence(F.min(day), F.max(day)).alias("days"))
    return date_range.select(explode("days").alias("calendar_date")).select(
        date_key(day).alias("date_key"),
        day,
        year(day).alias("calendar_year"),
        quarter(day).alias("calendar_quarter"),
        month(day).alias("calendar_month"),
        dayofmonth(day).alias("day_of_month"),
        extract(lit("YEAROFWEEK"), day).alias("iso_year"),
        weekofyear(day).alias("iso_week"),
        (weekday(day) + 1).alias("iso_weekday"),
        (weekday(day) >= 5).alias("is_weekend"),
    )
