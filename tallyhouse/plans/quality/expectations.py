"""Data quality expectations and their failure actions, one per known source anomaly."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.metrics import safe_divide
from tallyhouse.operators.checks import IntegrityError
from tallyhouse.operators.joins import combine_summaries
from tallyhouse.operators.sieve import KeyPrefilter
from tallyhouse.plans.profiling.profiles import find_unknown_merchants
from tallyhouse.plans.quality.changes import find_stale_changes
from tallyhouse.plans.silver.validation import (
    COMMA_AMOUNT,
    LATE_ARRIVAL,
    REJECTION_RULES,
    classify,
)

METRICS = "dq_metrics"

# Action taken when a row fails each expectation.
EXPECTATION_ACTIONS = {
    **{rule.name: "quarantine" for rule in REJECTION_RULES},
    "duplicate_id": "drop",
    LATE_ARRIVAL.name: "warn",
    COMMA_AMOUNT.name: "warn",
    "unknown_merchant": "warn",
    "stale_change": "warn",
}


def expectation_metrics(
    payments: DataFrame, changes: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Count checked and failed Bronze rows for every expectation, even those with no failures."""
    counts = combine_summaries(
        _payment_counts(payments),
        find_unknown_merchants(payments, merchants).agg(
            _count_rows_where(isnotnull("merchant_id")).alias("unknown_merchant")
        ),
        changes.agg(count("*").alias("n_changes")),
        find_stale_changes(changes).agg(count("*").alias("stale_change")),
    )
    expectations = (
        struct(
            lit(name).alias("expectation"),
            lit(action).alias("on_failure"),
            col("n_changes" if name == "stale_change" else "n_payments").alias(
                "n_checked"
            ),
            col(name).alias("n_failed"),
        )
        for name, action in EXPECTATION_ACTIONS.items()
    )
    metrics = counts.select(inline(array(*expectations)))
    return metrics.withColumn("failed_share", safe_divide("n_failed", "n_checked"))


def enforce_failure_thresholds(
    metrics: DataFrame, thresholds: Mapping[str, float]
) -> None:
    """Raise if an expectation in `thresholds` exceeds its maximum failure rate."""
    if unknown := sorted(thresholds.keys() - EXPECTATION_ACTIONS.keys()):
        raise ValueError(f"there are no such expectations: {', '.join(unknown)}")
    rates = dict(metrics.select("expectation", "failed_share").fillna(0).collect())
    if exceeded := {
        name: rates[name] for name in thresholds if rates[name] > thresholds[name]
    }:
        raise IntegrityError(f"expectations fail too often: {exceeded}")


def _payment_counts(payments: DataFrame) -> DataFrame:
    """Count rows, valid duplicates and violations of each row-level rule, parsing each row once.

    All rows are grouped by a bitmask of their violations. Valid rows whose id may be duplicated
    are also grouped by that id.
    """
    rules = dict(enumerate([*REJECTION_RULES, LATE_ARRIVAL, COMMA_AMOUNT]))
    violation_mask = sum(
        rule.is_broken().cast("int") * 2**bit for bit, rule in rules.items()
    )
    valid_id = when(col("is_valid") & col("_may_repeat"), col("transaction_id"))
    duplicate_prefilter = KeyPrefilter.of_repeats(payments, ["transaction_id"])
    counts = (
        classify(duplicate_prefilter.flagged(payments, "_may_repeat"))
        .select(violation_mask.alias("faults"), valid_id.alias("valid_id"))
        .groupingSets([["faults"], ["valid_id"]], "faults", "valid_id")
        .agg(count("*").alias("n_rows"))
    )
    return counts.agg(
        _count_rows_where(isnotnull("faults")).alias("n_payments"),
        (_count_rows_where(isnotnull("valid_id")) - count("valid_id")).alias(
            "duplicate_id"
        ),
        *(
            _count_rows_where(bit_get("faults", lit(bit)) == 1).alias(rule.name)
            for bit, rule in rules.items()
        ),
    )


def _count_rows_where(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col("n_rows"))))
