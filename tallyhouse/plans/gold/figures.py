"""Transformations that build the Gold tables from Silver.

Payments are always aggregated before being joined to merchants or customers, so the joins see one
row per key and currency and a high-volume merchant cannot cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    explode_outer,
    isnotnull,
    lit,
    map_filter,
    map_from_arrays,
    try_element_at,
)

from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.metrics import (
    TIME_SPAN_COLUMNS,
    metrics,
    time_span_aggs,
    totals,
)
from tallyhouse.operators.history import END_COLUMN, START_COLUMN
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.silver.customers import get_added_fields, get_current_versions
from tallyhouse.plans.silver.merchants import UNKNOWN_MERCHANT_NAME
from tallyhouse.sources.feeds import MERCHANT_FIELDS

DAILY_KPIS = "gold_daily_kpis"
MERCHANT_PERFORMANCE = "gold_merchant_performance"
CUSTOMER_360 = "gold_customer_360"
MERCHANT_DAILY = "agg_merchant_daily"


def event_date() -> Column:
    """Return the UTC date of a payment's event time, regardless of when it arrived."""
    return utc_day("event_ts").alias("event_date")


def compute_daily_metrics(payments: DataFrame, by: str) -> DataFrame:
    """Compute the standard metrics per day, `by` column and currency."""
    daily_totals = payments.groupBy(event_date(), by, "currency").agg(*totals())
    return daily_totals.select("event_date", by, "currency", *metrics())


def lifetime_totals(payments: DataFrame, by: str) -> DataFrame:
    """Aggregate counts, revenue and first and last payment times per `by` column and currency."""
    return payments.groupBy(by, "currency").agg(*totals(), *time_span_aggs())


def enrich_merchant_totals(
    merchant_totals: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Join merchant attributes to `lifetime_totals`.

    Unknown merchants are kept and flagged, so no revenue is lost.
    """
    return (
        merchant_totals.join(merchants, "merchant_id", "left")
        .select(
            "merchant_id", "currency", *metrics(), *TIME_SPAN_COLUMNS, *MERCHANT_FIELDS
        )
        .withColumn("is_known_merchant", isnotnull("merchant_name"))
        .fillna({"merchant_name": UNKNOWN_MERCHANT_NAME})
    )


def describe_customers(customer_totals: DataFrame, history: DataFrame) -> DataFrame:
    """Join each open account to its `lifetime_totals`.

    An account with no payments gets one row with null metrics.
    """
    accounts = get_current_versions(history)
    attribute_columns = accounts.drop("customer_id").columns
    return accounts.join(customer_totals, "customer_id", "left").select(
        "customer_id", "currency", *attribute_columns, *metrics(), *TIME_SPAN_COLUMNS
    )


def merchant_performance(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Compute the standard metrics per merchant and currency, with merchant attributes."""
    return enrich_merchant_totals(lifetime_totals(payments, "merchant_id"), merchants)


def build_customer_360(payments: DataFrame, history: DataFrame) -> DataFrame:
    """Return each current customer's record with the standard metrics per currency."""
    return describe_customers(lifetime_totals(payments, "customer_id"), history)


def compare_added_attributes(history: DataFrame, customer_view: DataFrame) -> DataFrame:
    """Compare attributes added by schema evolution between the history and the customer view.

    Returns one row per version and non-null added attribute. A version with no such attribute gets
    one row with a null attribute name and values.
    """
    added_fields = get_added_fields(history)
    attribute_map = map_from_arrays(lit(added_fields), array(*added_fields)).cast(
        "map<string,string>"
    )
    gold_values = customer_view.select("customer_id", *added_fields).distinct()
    non_null_attributes = map_filter(attribute_map, lambda _, value: value.isNotNull())
    attribute = explode_outer(non_null_attributes).alias(
        "attribute_name", "attribute_value"
    )
    return (
        lookup(
            history,
            gold_values.select("customer_id", attribute_map.alias("_shown")),
            ["customer_id"],
        )
        .select("customer_id", START_COLUMN, END_COLUMN, attribute, "_shown")
        .withColumn("gold_value", try_element_at("_shown", "attribute_name"))
        .drop("_shown")
    )
