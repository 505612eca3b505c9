"""Fraud alert monitoring: notifications, dashboard metrics and investigation cases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    lit,
    trunc,
    when,
)

from tallyhouse.functions.dates import elapsed_micros, utc_week
from tallyhouse.functions.metrics import is_success, money_or_zero, safe_divide
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.ordered import OrderedGroups, running_max
from tallyhouse.plans.fraud.rules import ALERT_DETAILS, BurstRule
from tallyhouse.plans.gold.figures import event_date

NOTIFY_THRESHOLD_PER_THOUSAND = 2


def days_to_notify(
    alerts: DataFrame,
    payments: DataFrame,
    per_thousand: float = NOTIFY_THRESHOLD_PER_THOUSAND,
) -> DataFrame:
    """Return the days and rules with more than `per_thousand` alerts per thousand payments."""
    daily_volume = payments.groupBy(event_date()).agg(count("*").alias("n_payments"))
    return (
        alerts.groupBy(event_date(), "rule_name")
        .agg(
            count("*").alias("n_alerts"),
            countDistinct("customer_id").alias("n_customers"),
        )
        .join(daily_volume, "event_date")
        .filter(1000 * col("n_alerts") > per_thousand * col("n_payments"))
        .withColumn(
            "alerts_per_thousand", safe_divide(1000 * col("n_alerts"), "n_payments")
        )
    )


def money_at_risk(
    alerts: DataFrame, payments: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Aggregate successful and alerted payments by week, merchant category and currency.

    Alerts already include the payment details, so they do not need to be joined to payments.
    """
    week = utc_week("event_ts").alias("week_start")
    keys = ["week_start", "category", "currency"]
    categories = merchants.select("merchant_id", "category")
    sales = payments.filter(is_success()).groupBy(week, "merchant_id", "currency")
    sales = sales.agg(count("*").alias("n_payments"), F.sum("amount").alias("revenue"))
    alerted = alerts.select("transaction_id", *ALERT_DETAILS, week).distinct()
    return (
        lookup(union_all([sales, alerted]), categories, ["merchant_id"])
        .groupBy(keys)
        .agg(
            F.sum("n_payments").alias("n_payments"),
            money_or_zero(F.sum("revenue")).alias("revenue"),
            count("transaction_id").alias("n_alerted"),
            money_or_zero(F.sum("amount")).alias("amount_at_risk"),
            countDistinct("customer_id").alias("n_alerted_customers"),
        )
        .withColumn("risk_share", safe_divide("amount_at_risk", "revenue"))
    )


def get_alert_changes(
    old_alerts: DataFrame,
    old_trigger: DataFrame,
    alerts: DataFrame,
    trigger: DataFrame,
    dashboard: DataFrame,
) -> DataFrame:
    """Count a run's raised and withdrawn alerts per day and rule, with the week's EUR at risk."""
    keys = ["event_date", "rule_name"]
    snapshots = [old_alerts.withColumn("old", lit(1)), alerts.withColumn("new", lit(1))]
    eur_by_week = dashboard.filter(col("currency") == "EUR").groupBy("week_start")
    return (
        union_all(snapshots)
        .groupBy(event_date(), "rule_name", "transaction_id")
        .agg(count("old").alias("old"), count("new").alias("new"))
        .groupBy(keys)
        .agg(
            F.sum("new").alias("n_alerts"),
            count_if(col("old") == 0).alias("n_raised"),
            count_if(col("new") == 0).alias("n_withdrawn"),
        )
        .join(old_trigger.select(*keys, lit(True).alias("was_triggered")), keys, "left")
        .join(trigger.select(*keys, lit(True).alias("is_triggered")), keys, "left")
        .fillna(False)
        .join(
            eur_by_week.agg(F.sum("amount_at_risk").alias("at_risk")),
            col("week_start") == trunc("event_date", "week"),
            "left",
        )
        .withColumn("week_at_risk_eur", money_or_zero(col("at_risk")))
        .drop("week_start", "at_risk")
    )


def sessionize_bursts(
    bursts: DataFrame, max_gap: int = BurstRule().period
) -> DataFrame:
    """Return one row per customer burst session, splitting on gaps over `max_gap` microseconds."""
    groups = OrderedGroups.plan(bursts, ["customer_id"], ["event_ts", "transaction_id"])
    lagged = groups.before(bursts, previous=running_max(col("event_ts")))
    is_new_session = col("previous").isNull() | (
        elapsed_micros("previous", "event_ts") > max_gap
    )
    session_start = when(is_new_session, col("event_ts"))
    return (
        groups.before(lagged, started=running_max(session_start))
        .groupBy("customer_id", coalesce(session_start, "started").alias("case_start"))
        .agg(
            F.max("event_ts").alias("case_end"),
            count("*").alias("n_payments"),
            countDistinct("merchant_id").alias("n_merchants"),
            F.max("n_burst").alias("peak_burst"),
        )
    )
