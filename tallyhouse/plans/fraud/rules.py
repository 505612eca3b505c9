"""Fraud rules for payment bursts and outlier amounts. Neither rule uses the fraud labels."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, try_divide

from tallyhouse.functions.dates import SECOND
from tallyhouse.functions.metrics import is_success
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.peaks import find_peak_candidates, with_peak_count
from tallyhouse.operators.quantiles import count_values, compute_medians
from tallyhouse.session import run_together
from tallyhouse.sources.scratch import materialize

ALERTS = "fraud_alerts"
ALERT_DETAILS = ("customer_id", "merchant_id", "event_ts", "amount", "currency")

# Scales a median absolute deviation (MAD) to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


@dataclass(frozen=True)
class BurstRule:
    """Flags a customer's successful payments in any sliding window with at least `min_payments`."""

    period_seconds: int = 120
    min_payments: int = 10

    @property
    def period(self) -> int:
        """The window length in microseconds. Both window bounds are inclusive."""
        return self.period_seconds * SECOND

    def candidates(self, payments: DataFrame) -> DataFrame:
        """Prefilter to the successful payments that could be part of a burst."""
        successful = payments.filter(is_success())
        return find_peak_candidates(
            successful, ["customer_id"], "event_ts", self.period, self.min_payments
        )

    def flag(self, payments: DataFrame) -> DataFrame:
        """Return each burst payment with `n_burst`, the peak count of any window containing it."""
        peak_counts = with_peak_count(
            self.candidates(payments),
            ["customer_id"],
            "event_ts",
            self.period,
            "n_burst",
        )
        return peak_counts.filter(col("n_burst") >= self.min_payments)


@dataclass(frozen=True)
class BigAmountRule:
    """Flags successful payments that are both large and outliers for their currency."""

    above_amount: int = 2000
    above_z: float = 4.0

    def flag(
        self, payments: DataFrame, baselines: DataFrame | None = None
    ) -> DataFrame:
        """Return outliers with their `robust_z`, computing `baselines` from `payments` if omitted."""
        baselines = (
            compute_amount_baselines(payments) if baselines is None else baselines
        )
        large_payments = payments.filter(
            is_success() & (col("amount") > self.above_amount)
        )
        return with_robust_z(large_payments, baselines).filter(
            col("robust_z") > self.above_z
        )


def compute_amount_baselines(payments: DataFrame) -> DataFrame:
    """Compute the exact median and MAD of successful payments' log amounts per currency.

    Amounts are roughly log-normal, and medians are robust to the fraudulent outliers.
    """
    counts = count_values(payments.filter(is_success()), ["currency"], log("amount"))
    medians = materialize(compute_medians(counts, ["currency"], "log_median"))
    deviations = lookup(counts, medians, ["currency"]).withColumn(
        "value", F.abs(col("value") - col("log_median"))
    )
    return materialize(
        compute_medians(deviations, ["currency", "log_median"], "log_deviation")
    )


def with_robust_z(payments: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add `robust_z`, which is null if the currency has no baseline or a MAD of zero."""
    z_score = try_divide(
        log("amount") - col("log_median"), MAD_TO_SIGMA * col("log_deviation")
    )
    return lookup(payments, baselines, ["currency"]).select(
        *payments.columns, z_score.alias("robust_z")
    )


def build_alerts(
    payments: DataFrame,
    burst_rule: BurstRule = BurstRule(),
    big_amount_rule: BigAmountRule = BigAmountRule(),
) -> DataFrame:
    """Return one alert per payment and rule that flags it.

    `payments` is read several times, so materialize it first.
    """
    rule_tasks = (
        partial(rule.flag, payments) for rule in (burst_rule, big_amount_rule)
    )
    return combine_alerts(*run_together(payments.sparkSession, *rule_tasks))


def combine_alerts(bursts: DataFrame, big_amounts: DataFrame) -> DataFrame:
    """Union the payments flagged by each rule, using that rule's own metric as `score`."""

    def to_alerts(rule_name: str, flagged: DataFrame, score_column: str) -> DataFrame:
        return flagged.select(
            "transaction_id",
            lit(rule_name).alias("rule_name"),
            *ALERT_DETAILS,
            col(score_column).cast("double").alias("score"),
        )

    return to_alerts("burst", bursts, "n_burst").union(
        to_alerts("big_amount", big_amounts, "robust_z")
    )
