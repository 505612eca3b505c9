"""Customer base reports built from the customer dimension."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    countDistinct,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    struct,
)

from tallyhouse.functions.dates import utc_day, utc_month, utc_week
from tallyhouse.functions.metrics import is_success, safe_divide
from tallyhouse.operators.history import END_COLUMN, START_COLUMN

TRACKED_COLUMNS = ("city", "kyc_level")


def count_daily_open_accounts(
    customers: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count open accounts per city and KYC level as of the end of each day.

    Each version contributes +1 on its `valid_from` day and -1 on its `valid_to` day. Only the
    running totals are expanded to daily rows, which avoids one row per version per day.
    """
    deltas = array(
        struct(utc_day("valid_from").alias("day"), lit(1).alias("change")),
        struct(utc_day("valid_to").alias("day"), lit(-1).alias("change")),
    )
    running_window = Window.partitionBy(*TRACKED_COLUMNS).orderBy("day")
    interval_end = coalesce(
        date_sub(lead("day").over(running_window), 1), lit(end_date)
    )
    return (
        customers.select(*TRACKED_COLUMNS, inline(deltas))
        .filter(col("day") <= end_date)
        .groupBy(*TRACKED_COLUMNS, greatest("day", lit(start_date)).alias("day"))
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {"n_customers": F.sum("change").over(running_window), "until": interval_end}
        )
        .filter("n_customers > 0")
        .withColumn("snapshot_date", explode(sequence("day", "until")))
        .select("snapshot_date", *TRACKED_COLUMNS, "n_customers")
    )


def count_monthly_transitions(customers: DataFrame) -> DataFrame:
    """Count city and KYC level changes per month. Reopening an account is not a transition."""
    previous_values = struct(*TRACKED_COLUMNS).alias("was")
    previous_versions = customers.select(
        "customer_id", col(END_COLUMN).alias(START_COLUMN), previous_values
    )
    month = utc_month("valid_from").alias("month_start")
    comparisons = (
        struct(
            lit(name).alias("attribute_name"),
            col("was")[name].alias("from_value"),
            col(name).alias("to_value"),
        )
        for name in TRACKED_COLUMNS
    )
    return (
        customers.join(previous_versions, ["customer_id", START_COLUMN])
        .select("customer_id", month, inline(array(*comparisons)))
        .filter("from_value IS DISTINCT FROM to_value")
        .groupBy("month_start", "attribute_name", "from_value", "to_value")
        .agg(
            count("*").alias("n_transitions"),
            countDistinct("customer_id").alias("n_customers"),
        )
    )


def compute_cohort_retention(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each weekly signup cohort's share with a successful payment, by week since signup."""
    cohort_week = utc_week(F.min("valid_from")).alias("cohort_week")
    cohorts = customers.groupBy("customer_id").agg(cohort_week)
    cohort_sizes = cohorts.groupBy("cohort_week").agg(count("*").alias("cohort_size"))
    active_weeks = payments.filter(is_success()).select(
        "customer_id", utc_week("event_ts").alias("week")
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    return (
        active_weeks.distinct()
        .join(cohorts, "customer_id")
        .filter("week >= cohort_week")
        .groupBy("cohort_week", weeks_since)
        .agg(count("*").alias("n_active"))
        .join(cohort_sizes, "cohort_week")
        .select("cohort_week", "weeks_since", "cohort_size", "n_active")
        .withColumn("retention", safe_divide("n_active", "cohort_size"))
    )
