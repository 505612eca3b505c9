"""Payment metrics shared by all published tables.

Counts and revenue are additive across partial aggregates; the two rates are derived from them in
the final step. Revenue is only meaningful per currency, so callers always group by currency.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when

MONEY_TYPE = "decimal(22,2)"
COUNT_COLUMNS = ("nb_transactions", "nb_success", "nb_failed")
TOTAL_COLUMNS = (*COUNT_COLUMNS, "revenue")
RATE_COLUMNS = ("avg_basket", "failure_rate")
TIME_SPAN_COLUMNS = ("first_transaction_at", "last_transaction_at")


def is_success() -> Column:
    """Return whether a payment succeeded."""
    return col("status") == "SUCCESS"


def totals() -> list[Column]:
    """Return aggregates for the three payment counts and the revenue from successful payments."""
    return [
        count("*").alias("nb_transactions"),
        count_if(is_success()).alias("nb_success"),
        count_if(col("status") == "FAILED").alias("nb_failed"),
        F.sum(when(is_success(), col("amount"))).alias("revenue"),
    ]


def sum_totals() -> list[Column]:
    """Return aggregates that roll up `totals` rows, including negated ones."""
    revenue = when(F.sum("nb_success") > 0, F.sum("revenue")).cast(MONEY_TYPE)
    return [
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        revenue.alias("revenue"),
    ]


def time_span_aggs(
    start_col: str = "event_ts", end_col: str = "event_ts"
) -> list[Column]:
    """Return aggregates for the first and last payment time, over payments or existing spans."""
    return [
        F.min(start_col).alias(TIME_SPAN_COLUMNS[0]),
        F.max(end_col).alias(TIME_SPAN_COLUMNS[1]),
    ]


def metrics() -> list[Column]:
    """Return the `totals` columns, followed by the average basket value and the failure rate."""
    return [
        *map(col, TOTAL_COLUMNS),
        safe_divide("revenue", "nb_success").alias(RATE_COLUMNS[0]),
        F.round(safe_divide("nb_failed", "nb_transactions"), 4).alias(RATE_COLUMNS[1]),
    ]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning null when the denominator is 0."""
    numerator, denominator = (
        col(c) if isinstance(c, str) else c for c in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def money_or_zero(total: Column) -> Column:
    """Cast a total to `MONEY_TYPE`, replacing null with 0.00."""
    return coalesce(total, lit(0)).cast(MONEY_TYPE)
