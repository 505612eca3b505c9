"""Jobs that report on revenue, merchants and customers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.analytics import accounts, revenue, segments, sketches
from tallyhouse.plans.analytics.forecast import DateRange, forecast_volume
from tallyhouse.plans.gold.figures import compute_daily_metrics
from tallyhouse.plans.gold.jobs import gold_customer_360, gold_merchant_performance
from tallyhouse.plans.silver.payments import read_payments
from tallyhouse.plans.star.dimensions import customer_dimension
from tallyhouse.plans.star.facts import load_fact_inputs
from tallyhouse.sources.feeds import CUSTOMERS
from tallyhouse.sources.scratch import materialize, new_folder
from tallyhouse.sources.warehouse import store_result

SNAPSHOT_DATE_RANGE = DateRange(date(2025, 11, 10), date(2026, 1, 4))
FORECAST_TRAINING = DateRange(date(2025, 11, 10), date(2025, 12, 21))
FORECAST_HORIZON = DateRange(date(2025, 12, 22), date(2025, 12, 28))


def late_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily volume and revenue by arrival delay, to show when a day is complete.

    `share_known` is the cumulative share of the day's payments received within `days_late` days.
    """
    return revenue.summarize_late_arrivals(read_payments(spark, data_dir))


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly metrics by merchant category and point-in-time customer city and KYC level.

    Later changes to a customer's city or KYC level do not reclassify earlier payments.
    """
    return revenue.aggregate_monthly_by_segment(*load_fact_inputs(spark, data_dir))


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by revenue per category and currency, with market shares.

    Shares are relative to the whole market, so the cumulative share measures concentration.
    """
    return revenue.rank_top_merchants(gold_merchant_performance(spark, data_dir))


def merchant_rolling_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merchant's daily metrics with the previous seven days and flag failure spikes.

    A spike (at least three failures and over twice the baseline rate) often means a faulty terminal.
    """
    return revenue.compare_to_baseline(
        compute_daily_metrics(read_payments(spark, data_dir), "merchant_id")
    )


def customer_base_daily(
    spark: SparkSession, data_dir: str, days: DateRange = SNAPSHOT_DATE_RANGE
) -> DataFrame:
    """Count open accounts per city and KYC level as of the end of each day in `days`.

    Changes take effect at their event time, even if they arrive late.
    """
    customers = customer_dimension(CUSTOMERS.read(spark, data_dir))
    return accounts.count_daily_open_accounts(customers, days.first, days.last)


def customer_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count city and KYC level changes per month.

    Reopening an account with different values is not a transition.
    """
    return accounts.count_monthly_transitions(_materialize_customers(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly signup cohort that pays in subsequent weeks.

    Cohorts include accounts that never pay or have since closed, to avoid survivorship bias.
    """
    return accounts.compute_cohort_retention(
        read_payments(spark, data_dir), _materialize_customers(spark, data_dir)
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a small sketch per day and channel, and estimate paying customers from the sketches.

    Daily distinct counts cannot be summed into weekly or monthly ones, but sketches can be merged.
    """
    daily_sketches = sketches.daily_customer_sketches(read_payments(spark, data_dir))
    return sketches.active_customers(
        store_result(sketches.DAILY_SKETCHES, daily_sketches)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each merchant's amount distribution as a baseline for individual payments.

    Quantiles are estimated from bounded-size sketches; counts, minimums and maximums are exact.
    """
    return sketches.compute_amount_quantiles(read_payments(spark, data_dir))


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion lag percentiles, to help choose how long to wait for late data.

    Lag is the number of seconds from payment to ingestion, grouped by ingestion date and channel.
    """
    return sketches.compute_ingestion_lag_quantiles(read_payments(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customers who pay in euros into four segments and save the model.

    Segments are k-means clusters based on activity, basket size and failure rate.
    """
    features = segments.build_customer_features(gold_customer_360(spark, data_dir))
    model = segments.fit_segmentation_model(features)
    model.save(new_folder(spark, "segment-model"))
    return segments.assign_segments(features, model)


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    training: DateRange = FORECAST_TRAINING,
    horizon: DateRange = FORECAST_HORIZON,
) -> DataFrame:
    """Return forecast and actual payment counts per channel for each day of `horizon`.

    An actual count far below the forecast probably indicates missing data.
    """
    return forecast_volume(read_payments(spark, data_dir), training, horizon)


def _materialize_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = customer_dimension(CUSTOMERS.read(spark, data_dir))
    return materialize(customers.drop("full_name", "phone"))
