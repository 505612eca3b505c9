"""Validation rules for raw payments, shared by all jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_join, col, inline, struct

from tallyhouse.functions.dates import DAY
from tallyhouse.functions.parsing import parse_amount, parse_time
from tallyhouse.operators.rules import ValidationRule, apply_rules
from tallyhouse.operators.sieve import flag_known_with_prefilter

STATUSES = ("SUCCESS", "FAILED", "PENDING")

_ARRIVAL_LAG = "unix_micros(_ingested_at) - unix_micros(event_ts_clean)"


def _rejection_rule(reason: str, condition: str) -> ValidationRule:
    """Build a rule that skips unparseable lines, which would only collect redundant reasons."""
    return ValidationRule(reason, f"transaction_id IS NOT NULL AND ({condition})")


# Listed in reporting order. Consumers of the quarantine depend on these reason codes.
REJECTION_RULES = (
    ValidationRule("ligne_json_illisible", "transaction_id IS NULL"),
    _rejection_rule("customer_id_null", "customer_id IS NULL"),
    _rejection_rule("merchant_id_null", "merchant_id IS NULL"),
    _rejection_rule("amount_invalide", "(amount_clean > 0) IS NOT TRUE"),
    _rejection_rule("event_ts_invalide", "event_ts_clean IS NULL"),
    _rejection_rule("event_ts_futur", f"{_ARRIVAL_LAG} < -{DAY}"),
    _rejection_rule("status_invalide", f"(status IN {STATUSES}) IS NOT TRUE"),
)

# Anomalies that are tolerated by default.
LATE_ARRIVAL = ValidationRule("late_arrival", f"{_ARRIVAL_LAG} >= {DAY}")
COMMA_AMOUNT = ValidationRule("comma_amount", "contains(amount, ',')")


def classify(
    bronze: DataFrame,
    *,
    reject_commas: bool = False,
    known_merchants: DataFrame | None = None,
    store_doubtful: bool = False,
) -> DataFrame:
    """Add `amount_clean`, `event_ts_clean`, `is_valid` and `rejection_reasons`, keeping all rows.

    Event time is compared with ingestion time, not the current time, so reruns are deterministic.
    `reject_commas` and `known_merchants` enforce the source's data contract, which is stricter than
    usually needed: no decimal commas and no unknown merchants. For `store_doubtful`, see
    `flag_known_with_prefilter`.
    """
    rules = list(REJECTION_RULES)
    if reject_commas:
        rules.append(_rejection_rule("amount_virgule", COMMA_AMOUNT.broken_when))
    if known_merchants is not None:
        bronze = flag_known_with_prefilter(
            bronze, known_merchants, "merchant_id", "_announced", store_doubtful
        )
        rules.append(
            _rejection_rule(
                "merchant_inconnu", "merchant_id IS NOT NULL AND NOT _announced"
            )
        )
    parsed = struct(
        parse_amount(col("amount")).alias("amount_clean"),
        parse_time(col("event_ts")).alias("event_ts_clean"),
    )
    # `inline` stops predicate pushdown from copying the parsers into every filter condition.
    rows = bronze.drop("amount_clean", "event_ts_clean").select(
        "*", inline(array(parsed))
    )
    return apply_rules(rows, rules)


def reasons_as_text() -> Column:
    """Format `rejection_reasons` as a pipe-delimited string for reports."""
    return array_join("rejection_reasons", "|").alias("rejection_reasons")
