"""Per-payment features derived from customer behaviour."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, log, struct, unix_micros, when

from tallyhouse.functions.dates import DAY, HOUR, MINUTE, SECOND, elapsed_micros
from tallyhouse.functions.metrics import is_success, safe_divide
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import (
    OrderedGroups,
    Timelines,
    running_max,
    running_sum,
)
from tallyhouse.sources.scratch import materialize

VELOCITY_WINDOWS = {"pace_2m": 2 * MINUTE, "pace_10m": 10 * MINUTE, "pace_1h": HOUR}


def build_point_in_time_features(payments: DataFrame) -> DataFrame:
    """Build features from each customer's strictly earlier payments, for use in real time."""
    events = payments.withColumn("time", unix_micros("event_ts"))
    timelines = Timelines.plan(events, ["customer_id"], ["time"])
    if not timelines.cuts or events.filter(~timelines.cuts.hot.matches()).isEmpty():
        return _compute_history_features(events, timelines)
    # Splitting hot keys costs a shuffle per window; unsplit keys share one across all three windows.
    is_hot_key = timelines.cuts.hot.matches()
    non_hot_features = _compute_history_features(
        events.filter(~is_hot_key), Timelines(timelines.keys, timelines.order)
    )
    return non_hot_features.union(
        _compute_history_features(materialize(events.filter(is_hot_key)), timelines)
    )


def _compute_history_features(events: DataFrame, customers: Timelines) -> DataFrame:
    event_micros, one = col("time"), lit(1)
    features = customers.before(
        events,
        n_prev_2m=running_sum(one, within=2 * MINUTE),
        n_prev_1h=running_sum(one, within=HOUR),
        n_prev_24h=running_sum(one, within=DAY),
        n_failed_24h=running_sum(when(col("status") == "FAILED", one), within=DAY),
        previous=running_max(event_micros),
    )
    features = customers.subdivided(events, "currency").before(
        features,
        events,
        n_spent=running_sum(when(is_success(), one)),
        spent=running_sum(when(is_success(), col("amount"))),
    )
    merchant_timelines = customers.subdivided(events, "merchant_id")
    features = merchant_timelines.before(features, events, n_visits=running_sum(one))
    return features.select(
        "transaction_id",
        "customer_id",
        "n_prev_2m",
        "n_prev_1h",
        "n_prev_24h",
        "n_failed_24h",
        ((event_micros - col("previous")) / SECOND).alias("seconds_since_prev"),
        safe_divide("amount", safe_divide("spent", "n_spent")).alias("amount_ratio"),
        (col("n_visits") == 0).alias("is_new_merchant"),
    )


def with_velocity_features(payments: DataFrame) -> DataFrame:
    """Add the customer's payment count within each of `VELOCITY_WINDOWS` around each payment.

    Counts look both backward and forward and include the payment itself. `surge` is the log ratio
    of the ten-minute count to the count expected from the rest of the hour. It is near 0 both for
    an isolated payment and for an agent account with consistently high volume.
    """
    keys = ["customer_id", "event_ts"]
    sort_columns = {
        "_forward": unix_micros("event_ts"),
        "_backward": -unix_micros("event_ts"),
    }
    window_counts = timestamp_counts = materialize(
        payments.groupBy(keys).count()
    ).withColumns(sort_columns)
    same_ts_count = col("count")
    for direction in sort_columns:
        aggregates = {
            name + direction: running_sum(same_ts_count, within=span)
            for name, span in VELOCITY_WINDOWS.items()
        }
        timelines = Timelines.plan(timestamp_counts, ["customer_id"], [direction])
        window_counts = timelines.before(window_counts, timestamp_counts, **aggregates)
    velocities = (
        sum((col(n + direction) for direction in sort_columns), same_ts_count).alias(n)
        for n in VELOCITY_WINDOWS
    )
    short_window = VELOCITY_WINDOWS["pace_10m"]
    long_window = VELOCITY_WINDOWS["pace_1h"]
    expected = 1 + (col("pace_1h") - col("pace_10m")) * (
        short_window / (long_window - short_window)
    )
    features = lookup(payments, window_counts.select(*keys, *velocities), keys)
    return features.withColumn("surge", log(col("pace_10m") / expected))


def find_duplicate_charges(payments: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Find successful payments that repeat an earlier one within `max_gap_seconds`.

    Payments are matched on customer, merchant, amount and currency.
    """
    match_keys = ["customer_id", "merchant_id", "amount", "currency"]
    order_by = ["event_ts", "transaction_id"]
    successful = payments.filter(is_success())
    gap = elapsed_micros("previous.event_ts", "event_ts")
    return (
        OrderedGroups.plan(successful, match_keys, order_by)
        .before(successful, previous=running_max(struct(order_by)))
        .filter(gap <= max_gap_seconds * SECOND)
        .select(
            "transaction_id",
            col("previous.transaction_id").alias("previous_transaction_id"),
            *match_keys,
            (gap / SECOND).alias("gap_seconds"),
        )
    )
