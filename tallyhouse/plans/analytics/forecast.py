"""Forecast daily payment volume as a baseline for detecting missing data."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    greatest,
    lit,
    map_from_entries,
    regr_intercept,
    regr_slope,
    sequence,
    struct,
    try_element_at,
    weekday,
    when,
    zeroifnull,
)

from tallyhouse.functions.metrics import safe_divide
from tallyhouse.plans.gold.figures import event_date


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of calendar dates."""

    first: date
    last: date


def forecast_volume(
    payments: DataFrame, training: DateRange, horizon: DateRange
) -> DataFrame:
    """Return actual and forecast counts per day of `horizon` for each channel seen in `training`.

    Each channel is modelled with day-of-week seasonal factors and a linear trend fitted to the
    seasonally adjusted counts. Days outside `training` do not affect the fit. Window partitions
    contain one row per day.
    """
    day = col("event_date")
    start_date = min(training.first, horizon.first)
    end_date = max(training.last, horizon.last)
    counts = (
        payments.groupBy(event_date(), "channel")
        .count()
        .filter(day.between(start_date, end_date))
    )
    daily_series = (
        counts.groupBy("channel")
        .agg(map_from_entries(collect_list(struct(day, "count"))).alias("counts"))
        .withColumn("event_date", explode(sequence(lit(start_date), lit(end_date))))
        .select(
            "channel", day, zeroifnull(try_element_at("counts", day)).alias("actual")
        )
    )
    channel_window = Window.partitionBy("channel")
    weekday_window = Window.partitionBy("channel", weekday(day))
    training_count = when(day.between(training.first, training.last), col("actual"))
    adjusted_count = safe_divide(training_count, "factor")
    day_index = datediff(day, lit(start_date))
    slope = regr_slope(adjusted_count, day_index).over(channel_window)
    trend = (
        regr_intercept(adjusted_count, day_index).over(channel_window)
        + slope * day_index
    )
    return (
        daily_series.withColumn("mean", avg(training_count).over(channel_window))
        .filter("mean > 0")
        .withColumn(
            "factor",
            coalesce(avg(training_count).over(weekday_window) / col("mean"), lit(1.0)),
        )
        .withColumn(
            "forecast", greatest(coalesce(trend, "mean") * col("factor"), lit(0.0))
        )
        .filter(day.between(horizon.first, horizon.last))
        .select(day.alias("forecast_date"), "channel", "actual", "forecast")
    )
