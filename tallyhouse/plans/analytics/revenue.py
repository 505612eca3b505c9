"""Revenue and merchant reports. All window functions here run on pre-aggregated data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    lit,
    row_number,
    unix_date,
)

from tallyhouse.functions.dates import (
    DAY,
    elapsed_micros,
    utc_month,
    count_full_periods,
)
from tallyhouse.functions.metrics import metrics, money_or_zero, safe_divide, totals
from tallyhouse.operators.joins import null_safe_join, lookup
from tallyhouse.plans.gold.figures import event_date
from tallyhouse.plans.star.versions import with_customer_version

TOP_MERCHANTS = 10
BASELINE_DAYS = 7
SPIKE_MIN_FAILED = 3
SPIKE_FACTOR = 2


def summarize_late_arrivals(payments: DataFrame) -> DataFrame:
    """Aggregate each day's payments by whole days late, with the cumulative share received."""
    days_late = greatest(
        count_full_periods(elapsed_micros("event_ts", "_ingested_at"), DAY), lit(0)
    )
    day_window = Window.partitionBy("event_date", "currency")
    count = F.sum("nb_transactions")
    return (
        payments.groupBy(
            event_date(), "currency", days_late.cast("int").alias("days_late")
        )
        .agg(*totals())
        .drop("nb_success", "nb_failed")
        .withColumn(
            "share_known",
            safe_divide(
                count.over(day_window.orderBy("days_late")), count.over(day_window)
            ),
        )
    )


def aggregate_monthly_by_segment(
    payments: DataFrame, customers: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Aggregate the standard metrics by month, merchant category, customer city and KYC level.

    `customers` and `merchants` are dimension tables. Customer attributes come from a point-in-time
    join, so later changes do not affect earlier payments.
    """
    categorised = lookup(
        payments, merchants.select("merchant_id", "category"), ["merchant_id"]
    )
    keys = ["month_start", "customer_city", "kyc_level", "category", "currency"]
    return (
        with_customer_version(
            categorised, customers, ["city", "kyc_level"], spread_like=payments
        )
        .withColumns(
            {"month_start": utc_month("event_ts"), "customer_city": col("city")}
        )
        .groupBy(keys)
        .agg(*totals())
        .select(*keys, *metrics())
    )


def rank_top_merchants(performance: DataFrame, top: int = TOP_MERCHANTS) -> DataFrame:
    """Return the `top` merchants by revenue per category and currency, with their market shares.

    Spark keeps only each task's top rows before the shuffle, so no task sorts an entire market.
    """
    keys = ["category", "currency"]
    with_revenue = performance.filter(col("revenue").isNotNull())
    market_totals = with_revenue.groupBy(keys).agg(F.sum("revenue").alias("market"))
    revenue_window = Window.partitionBy(keys).orderBy(desc("revenue"), "merchant_id")
    ranked = with_revenue.withColumn("merchant_rank", row_number().over(revenue_window))
    return null_safe_join(
        ranked.filter(col("merchant_rank") <= top), market_totals, keys, "inner"
    ).select(
        *keys,
        "merchant_rank",
        "merchant_id",
        "merchant_name",
        "revenue",
        safe_divide("revenue", "market").alias("market_share"),
        safe_divide(F.sum("revenue").over(revenue_window), "market").alias(
            "cumulative_share"
        ),
    )


def compare_to_baseline(
    daily_metrics: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Compare daily merchant metrics with the previous `baseline_days` and flag failure spikes."""
    baseline_window = Window.partitionBy("merchant_id", "currency").orderBy(
        unix_date("event_date")
    )
    baseline_window = baseline_window.rangeBetween(-baseline_days, -1)
    # Cross-multiply as decimals to compare the two failure rates exactly.
    failed, prior_failed = (
        col(c).cast("decimal(18,0)") for c in ("nb_failed", "prior_failed")
    )
    exceeds_threshold = failed * col("prior_transactions") > (
        SPIKE_FACTOR * prior_failed * col("nb_transactions")
    )
    return daily_metrics.select(
        "event_date",
        "merchant_id",
        "currency",
        "nb_transactions",
        "nb_failed",
        coalesce(F.sum("nb_transactions").over(baseline_window), lit(0)).alias(
            "prior_transactions"
        ),
        coalesce(F.sum("nb_failed").over(baseline_window), lit(0)).alias(
            "prior_failed"
        ),
        money_or_zero(F.sum("revenue").over(baseline_window)).alias("prior_revenue"),
    ).withColumns(
        {
            "prior_failure_rate": safe_divide("prior_failed", "prior_transactions"),
            "failure_spike": (failed >= SPIKE_MIN_FAILED) & exceeds_threshold,
        }
    )
