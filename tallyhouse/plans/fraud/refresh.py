"""Refresh an environment's fraud alerts and their downstream tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, unix_micros

from tallyhouse.functions.metrics import is_success
from tallyhouse.operators.incremental import IncrementalTransform, AffectedKeys, Update
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.sieve import KeyPrefilter
from tallyhouse.plans.fraud import monitoring
from tallyhouse.plans.fraud.rules import (
    ALERT_DETAILS,
    ALERTS,
    BigAmountRule,
    BurstRule,
    combine_alerts,
)
from tallyhouse.plans.silver.merchants import MERCHANT_RECORDS
from tallyhouse.plans.silver.payments import PAYMENTS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import TableChanges, Table
from tallyhouse.sources.warehouse import Warehouse

TRIGGER = "fraud_alert_trigger"
DASHBOARD = "fraud_dashboard"


@dataclass(frozen=True)
class AlertConfig:
    """Thresholds for both rules and for notifications (in alerts per thousand payments)."""

    burst: BurstRule = BurstRule()
    big_amount: BigAmountRule = BigAmountRule()
    notify_above: float = monitoring.NOTIFY_THRESHOLD_PER_THOUSAND

    def refresh(self, warehouse: Warehouse) -> None:
        """Refresh the alerts table, then the trigger and dashboard tables derived from it.

        Bursts are recomputed only around new payments. All large amounts are re-evaluated, since
        every payment shifts the exact baselines. New thresholds apply once new payments arrive.
        """
        bursts_table = (
            f"bursts_of_{self.burst.min_payments}_in_{self.burst.period_seconds}s"
        )
        columns = ["transaction_id", *ALERT_DETAILS, "n_burst"]
        burst_payments_derivation(self.burst, columns).refresh(
            warehouse, bursts_table, [PAYMENTS]
        )
        alerts = IncrementalTransform(
            lambda bursts, payments: combine_alerts(
                bursts, self.big_amount.flag(payments)
            )
        )
        alerts.refresh(warehouse, ALERTS, [bursts_table, PAYMENTS])
        trigger = IncrementalTransform(
            partial(monitoring.days_to_notify, per_thousand=self.notify_above)
        )
        dashboard = IncrementalTransform(monitoring.money_at_risk)
        warehouse.run_together(
            lambda _: trigger.refresh(warehouse, TRIGGER, [ALERTS, PAYMENTS]),
            lambda _: dashboard.refresh(
                warehouse, DASHBOARD, [ALERTS, PAYMENTS, MERCHANT_RECORDS]
            ),
        )


def burst_payments_derivation(
    rule: BurstRule, columns: Sequence[str], counted: Column | None = None
) -> IncrementalTransform:
    """Build an incremental transform that outputs the given `columns` of burst payments.

    `counted` optionally filters the payments that count towards a burst. Incomplete bursts need no
    separate state: a new payment only affects the same customer's payments within one window of
    it, and those are re-evaluated from the surrounding stored payments.
    """
    counted = is_success() if counted is None else is_success() & counted
    event_micros = unix_micros("event_ts")

    def find_bursts(payments: DataFrame) -> DataFrame:
        return rule.flag(payments.filter(counted)).select(*columns)

    def update(table: Table, changes: TableChanges) -> Update:
        changed = changes.touched.filter(counted).groupBy("customer_id")
        time_ranges = materialize(
            changed.agg(
                F.min(event_micros).alias("first"), F.max(event_micros).alias("last")
            )
        )
        (earliest,) = time_ranges.agg(coalesce(F.min("first"), lit(0))).first()

        def filter_recent(lookback: int, df: DataFrame) -> DataFrame:
            # The literal bound is pushed down to the scan, which can then skip all older files.
            return df.filter(
                col("event_ts") >= timestamp_micros(lit(earliest - lookback))
            )

        def filter_affected(margin: int, df: DataFrame) -> DataFrame:
            is_in_range = event_micros.between(
                col("first") - margin, col("last") + margin
            )
            joined = lookup(
                filter_recent(margin, df), time_ranges, ["customer_id"], "inner"
            )
            return joined.filter(is_in_range).select(df.columns)

        # Join only the few burst payments to the time ranges, not all the surrounding payments.
        prefilter = KeyPrefilter.of(time_ranges.select("customer_id"))
        bursts = materialize(
            find_bursts(
                prefilter.caught(filter_recent(2 * rule.period, changes.current))
            )
        )
        recomputed = materialize(filter_affected(rule.period, bursts))
        existing = filter_affected(rule.period, table.read())
        stale_keys = AffectedKeys(
            existing.subtract(recomputed).select("transaction_id")
        )
        return stale_keys.upsert(table, recomputed.subtract(existing))

    return IncrementalTransform(find_bursts, update)
