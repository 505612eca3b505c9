"""Approximate aggregates using bounded-size sketches that merge across tasks at any group size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)

from tallyhouse.functions.dates import SECOND, elapsed_micros, count_full_periods
from tallyhouse.functions.metrics import is_success
from tallyhouse.plans.bronze.compaction import ingest_date
from tallyhouse.plans.gold.figures import event_date

DAILY_SKETCHES = "daily_customer_sketches"

# 2^14 registers take at most 16 KB and give a standard error of 0.8 percent.
_HLL_REGISTER_BITS = 14


def daily_customer_sketches(payments: DataFrame) -> DataFrame:
    """Count successful payments and build a HyperLogLog customer sketch per day and channel."""
    # Hash the ID first: sketches ignore empty strings, which are valid IDs here.
    sketch = hll_sketch_agg(xxhash64("customer_id"), _HLL_REGISTER_BITS)
    daily_groups = payments.filter(is_success()).groupBy(event_date(), "channel")
    return daily_groups.agg(count("*").alias("n_payments"), sketch.alias("customers"))


def active_customers(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate paying customers per channel by day, week and month."""
    periods = [lit("day"), col("event_date")]
    for grain in ("week", "month"):
        periods += [lit(grain), trunc("event_date", grain)]
    return (
        sketches.select(
            "*", explode(create_map(*periods)).alias("grain", "period_start")
        )
        .groupBy("grain", "period_start", "channel")
        .agg(
            F.sum("n_payments").alias("n_payments"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("active_customers"),
        )
    )


def compute_amount_quantiles(payments: DataFrame) -> DataFrame:
    """Estimate successful amount quantiles per merchant and currency, within 0.1% rank error."""
    keys = ["merchant_id", "currency"]
    percentiles = (25, 50, 75, 95)
    return (
        payments.filter(is_success())
        .groupBy(keys)
        .agg(
            count("*").alias("n_payments"),
            F.min("amount").alias("min_amount"),
            _approx_percentiles("amount", percentiles, accuracy=1_000),
            F.max("amount").alias("max_amount"),
        )
        .select(
            *keys,
            "n_payments",
            "min_amount",
            *_percentile_columns("p", percentiles),
            "max_amount",
        )
    )


def compute_ingestion_lag_quantiles(payments: DataFrame) -> DataFrame:
    """Estimate quantiles of payment-to-ingestion lag in seconds, within 0.01% rank error."""
    percentiles = (50, 95, 99)
    return (
        payments.withColumn(
            "lag",
            count_full_periods(elapsed_micros("event_ts", "_ingested_at"), SECOND),
        )
        .groupBy(ingest_date(), "channel")
        .agg(
            count("*").alias("n_payments"),
            _approx_percentiles("lag", percentiles, accuracy=10_000),
            F.max("lag").alias("max_lag"),
        )
        .select(
            "ingest_date",
            "channel",
            "n_payments",
            *_percentile_columns("lag_p", percentiles),
            "max_lag",
        )
    )


def _approx_percentiles(
    column: str, percentiles: Sequence[int], accuracy: int
) -> Column:
    fractions = [percentile / 100 for percentile in percentiles]
    return percentile_approx(column, fractions, accuracy).alias("percentiles")


def _percentile_columns(prefix: str, percentiles: Sequence[int]) -> list[Column]:
    values = col("percentiles")
    return [
        values[index].alias(f"{prefix}{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
