"""Validate the payment stream and keep the daily KPIs in sync with it."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame

from tallyhouse.functions.dates import HOUR, elapsed_micros
from tallyhouse.operators.incremental import make_row_level_transform
from tallyhouse.plans.gold.refresh import refresh_daily_kpis
from tallyhouse.plans.silver.payments import PAYMENTS, route_payments
from tallyhouse.plans.silver.validation import classify
from tallyhouse.sources.streams import process_available_batches
from tallyhouse.sources.tables import Progress
from tallyhouse.sources.warehouse import Warehouse

TOO_LATE = "too_late_transactions"
MAX_LATENESS = 96 * HOUR


def is_on_time(max_lateness: int = MAX_LATENESS) -> Column:
    """Return true for payments ingested at most `max_lateness` microseconds after the event time.

    Unlike a watermark, this is evaluated per row, so a payment dated 2099 cannot make others late
    and the result does not depend on micro-batch boundaries.
    """
    return elapsed_micros("event_ts", "_ingested_at") <= max_lateness


def stream_payments(
    warehouse: Warehouse,
    bronze: DataFrame,
    *downstream_steps: Callable[[Warehouse], object]
) -> None:
    """Merge each batch into the payments and quarantine tables, then run `downstream_steps`."""

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        route_payments(warehouse, classify(batch_df), progress, raw=batch_df)
        warehouse.run_together(*downstream_steps)

    # Another job may have merged batches that these downstream steps have not processed yet.
    if warehouse.table(PAYMENTS).version:
        warehouse.run_together(*downstream_steps)
    process_available_batches(bronze, warehouse.checkpoint("payments"), process_batch)


def stream_daily_figures(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Add new payments to the daily KPIs, routing those past `MAX_LATENESS` to a separate table."""
    refresh_on_time_kpis = partial(refresh_daily_kpis, counted=is_on_time())
    stream_payments(warehouse, bronze, refresh_on_time_kpis, _refresh_too_late_payments)


def _refresh_too_late_payments(warehouse: Warehouse) -> None:
    transform = make_row_level_transform(
        "transaction_id", lambda payments: payments.filter(~is_on_time())
    )
    transform.refresh(warehouse, TOO_LATE, [PAYMENTS])
