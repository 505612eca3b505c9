"""Generate fraud alerts from the payment stream.

Each alert is appended exactly once. It is retracted only if its payment is superseded by an earlier
duplicate that arrived out of order.
"""

from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.operators.incremental import make_row_level_transform
from tallyhouse.plans.bronze.ingest import parse_lines, to_bronze
from tallyhouse.plans.fraud.refresh import burst_payments_derivation
from tallyhouse.plans.fraud.rules import (
    BigAmountRule,
    BurstRule,
    compute_amount_baselines,
)
from tallyhouse.plans.silver.payments import PAYMENTS, filter_new_payments
from tallyhouse.sources import landing
from tallyhouse.sources.feeds import TRANSACTIONS
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.payments import is_on_time, stream_payments

BURST_ALERTS = "burst_alerts"
AMOUNT_ALERTS = "big_amount_alerts"
AMOUNT_BASELINES = "amount_norms"


def stream_burst_alerts(
    warehouse: Warehouse, bronze: DataFrame, rule: BurstRule = BurstRule()
) -> None:
    """Flag a burst's payments in the batch that completes it, ignoring any past `MAX_LATENESS`."""
    transform = burst_payments_derivation(
        rule, ["transaction_id", "customer_id", "event_ts"], is_on_time()
    )
    refresh_alerts = partial(
        transform.refresh, name=BURST_ALERTS, source_names=[PAYMENTS]
    )
    stream_payments(warehouse, bronze, refresh_alerts)


def stream_amount_alerts(
    warehouse: Warehouse,
    landing_dir: str,
    history: DataFrame,
    rule: BigAmountRule = BigAmountRule(),
) -> None:
    """Alert on outlier amounts directly from landing files, skipping IDs already in `history`.

    Baselines are computed from the payments in `history` on the first run and then stay fixed.
    """
    baselines = warehouse.table(AMOUNT_BASELINES)
    alerts = warehouse.table(AMOUNT_ALERTS)
    if not baselines.version:
        baselines.overwrite(compute_amount_baselines(history))
    alerts.create(
        "transaction_id string, customer_id string, currency string, amount decimal(12,2), "
        "robust_z double, _source_file string"
    )

    def find_outliers(payments: DataFrame) -> DataFrame:
        return filter_new_payments(
            rule.flag(payments, baselines.read()), history
        ).select(alerts.columns)

    def refresh_alerts(warehouse: Warehouse) -> None:
        make_row_level_transform("transaction_id", find_outliers).refresh(
            warehouse, AMOUNT_ALERTS, [PAYMENTS]
        )

    if landing.feed_folder_exists(warehouse.spark, landing_dir, TRANSACTIONS):
        lines = landing.stream_lines(warehouse.spark, landing_dir, TRANSACTIONS)
        stream_payments(
            warehouse, to_bronze(parse_lines(lines), TRANSACTIONS), refresh_alerts
        )
