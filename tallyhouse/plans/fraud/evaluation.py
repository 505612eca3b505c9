"""Evaluate the fraud rules against confirmed fraud labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.dates import SECOND
from tallyhouse.functions.metrics import is_success, safe_divide
from tallyhouse.operators.incremental import filter_by_keys
from tallyhouse.operators.joins import flag_known, combine_summaries
from tallyhouse.operators.peaks import with_peak_count
from tallyhouse.plans.fraud.rules import BurstRule
from tallyhouse.sources.scratch import materialize

RULE_NAMES = ("burst", "big_amount")
SWEEP_WINDOW_SECONDS = (60, 120, 300, 600)
SWEEP_MIN_COUNTS = (5, 10, 15, 20)


def evaluate_rules(
    alerts: DataFrame, labels: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute precision and recall for each rule on its own scenario, and for both on all fraud.

    Malformed or quarantined records cannot be detected, so `recall_in_silver` excludes them.
    """
    alerted = alerts.groupBy("transaction_id").agg(
        collect_set("rule_name").alias("rules")
    )
    silver_frauds = payments.select("transaction_id").join(
        labels, "transaction_id", "left_semi"
    )
    ground_truth = labels.join(
        silver_frauds.withColumn("in_silver", lit(True)), "transaction_id", "left"
    )

    def count_outcomes(rule_name: str, is_alerted: Column, is_fraud: Column) -> Column:
        return struct(
            lit(rule_name).alias("rule_name"),
            count_if(is_alerted).alias("n_alerted"),
            count_if(is_fraud).alias("n_true"),
            count_if(is_fraud & col("in_silver")).alias("n_true_in_silver"),
            count_if(is_alerted & is_fraud).alias("n_hits"),
        )

    rule_counts = [
        count_outcomes(n, array_contains("rules", n), col("scenario") == n)
        for n in RULE_NAMES
    ]
    rule_counts.append(count_outcomes("any", isnotnull("rules"), isnotnull("scenario")))
    return (
        alerted.join(ground_truth, "transaction_id", "full")
        .agg(array(*rule_counts).alias("rows"))
        .select(inline("rows"))
        .withColumns(
            {
                **_precision_recall_columns(),
                "recall_in_silver": safe_divide("n_hits", "n_true_in_silver"),
            }
        )
    )


def find_false_negatives(
    alerts: DataFrame, labels: DataFrame, payments: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Return the confirmed frauds that raised no alert, with the `cause` of each miss.

    The cause is `unreadable` if no line with the id could be parsed, `quarantined` if all were
    rejected, `not_successful` if the rules skip that payment status, or else `below_thresholds`.
    """
    false_negatives = materialize(labels.join(alerts, "transaction_id", "left_anti"))
    ids = false_negatives.select("transaction_id")
    statuses = filter_by_keys(payments.select("transaction_id", "status"), ids)
    cause = (
        when(is_success(), "below_thresholds")
        .when(isnotnull("status"), "not_successful")
        .when(col("arrived"), "quarantined")
        .otherwise("unreadable")
    )
    return (
        flag_known(
            false_negatives, filter_by_keys(bronze, ids), "transaction_id", "arrived"
        )
        .join(statuses, "transaction_id", "left")
        .select("transaction_id", "scenario", cause.alias("cause"))
    )


def sweep_burst_rule(
    payments: DataFrame,
    labels: DataFrame,
    periods: Sequence[int] = SWEEP_WINDOW_SECONDS,
    counts: Sequence[int] = SWEEP_MIN_COUNTS,
) -> DataFrame:
    """Compute burst rule precision, recall and F1 for each window (in seconds) and minimum count.

    Candidates are computed once, since those of the least strict rule are a superset of the rest.
    """
    frauds = labels.filter("scenario = 'burst'").select("transaction_id", "scenario")
    candidates = BurstRule(max(periods), min(counts)).candidates(payments)
    labelled = candidates.join(frauds, "transaction_id", "left")
    events = materialize(labelled.select("customer_id", "event_ts", "scenario"))
    events = events.withColumn("seconds", explode(lit(list(periods))))
    window_micros = col("seconds").cast("bigint") * SECOND
    peaks = with_peak_count(
        events, ["customer_id", "seconds"], "event_ts", window_micros, "n_burst"
    )

    def count_outcomes(window_seconds: int, min_payments: int) -> Column:
        is_flagged = (col("seconds") == window_seconds) & (
            col("n_burst") >= min_payments
        )
        return struct(
            lit(window_seconds).alias("period_seconds"),
            lit(min_payments).alias("min_payments"),
            count_if(is_flagged).alias("n_alerted"),
            count_if(is_flagged & isnotnull("scenario")).alias("n_hits"),
        )

    grid = array(
        *(count_outcomes(seconds, count) for seconds in periods for count in counts)
    )
    silver_frauds = payments.join(frauds, "transaction_id", "left_semi")
    f1 = safe_divide(2 * col("n_hits"), col("n_alerted") + col("n_true"))
    return (
        combine_summaries(
            peaks.agg(grid.alias("grid")),
            silver_frauds.agg(F.count("*").alias("n_true")),
        )
        .select(inline("grid"), "n_true")
        .select("period_seconds", "min_payments", "n_alerted", "n_true", "n_hits")
        .withColumns({**_precision_recall_columns(), "f1": f1})
    )


def _precision_recall_columns() -> dict[str, Column]:
    return {
        "precision_rate": safe_divide("n_hits", "n_alerted"),
        "recall_rate": safe_divide("n_hits", "n_true"),
    }
