"""Incrementally refresh the stored Gold tables from changes in Silver.

New payments are added to the stored totals, so earlier payments are not rescanned and there is no
cutoff for late-arriving data. A refresh rewrites only the affected days or key buckets.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from tallyhouse.functions.metrics import (
    TIME_SPAN_COLUMNS,
    TOTAL_COLUMNS,
    sum_totals,
    metrics,
    time_span_aggs,
)
from tallyhouse.operators.incremental import (
    IncrementalTransform,
    AffectedKeys,
    Update,
    filter_by_keys,
)
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.gold import figures
from tallyhouse.plans.silver.customers import HISTORY, get_current_versions
from tallyhouse.plans.silver.merchants import MERCHANT_RECORDS
from tallyhouse.plans.silver.payments import PAYMENTS
from tallyhouse.sources.tables import TableChanges, Table
from tallyhouse.sources.warehouse import Warehouse

CUSTOMER_TOTALS = "customer_totals"


def refresh_gold(warehouse: Warehouse) -> None:
    """Refresh the daily, merchant and customer tables concurrently."""
    warehouse.run_together(
        refresh_daily_kpis, refresh_merchant_performance, refresh_customer_360
    )


def refresh_daily_kpis(warehouse: Warehouse, counted: Column | None = None) -> Table:
    """Overwrite the KPIs of days with changed payments. `counted` is an optional payment filter."""
    transform = _daily_metrics_derivation(
        "channel", lit(True) if counted is None else counted
    )
    return transform.refresh(warehouse, figures.DAILY_KPIS, [PAYMENTS])


def refresh_merchant_daily(warehouse: Warehouse) -> Table:
    """Overwrite the per-merchant metrics of days with changed payments."""
    transform = _daily_metrics_derivation("merchant_id", lit(True))
    return transform.refresh(warehouse, figures.MERCHANT_DAILY, [PAYMENTS])


def refresh_merchant_performance(warehouse: Warehouse) -> Table:
    """Upsert the merchants that have new payments or a new record."""
    transform = IncrementalTransform(figures.merchant_performance, _merchant_updates)
    return transform.refresh(
        warehouse, figures.MERCHANT_PERFORMANCE, [PAYMENTS, MERCHANT_RECORDS]
    )


def refresh_customer_360(warehouse: Warehouse) -> Table:
    """Insert, update or delete the rows of the customers that have new payments or changes.

    A separate table also keeps totals for closed and unknown customers, so a late-arriving account
    picks up its earlier payments without a scan of the payment history.
    """
    totals_transform = IncrementalTransform(
        partial(figures.lifetime_totals, by="customer_id"), _total_updates
    )
    totals_transform.refresh(warehouse, CUSTOMER_TOTALS, [PAYMENTS])
    view_transform = IncrementalTransform(figures.describe_customers, _customer_updates)
    return view_transform.refresh(
        warehouse, figures.CUSTOMER_360, [CUSTOMER_TOTALS, HISTORY]
    )


def _daily_metrics_derivation(by: str, counted: Column) -> IncrementalTransform:
    group_keys = ["event_date", by, "currency"]

    def build(payments: DataFrame) -> DataFrame:
        return figures.compute_daily_metrics(payments.filter(counted), by)

    def update(table: Table, payments: TableChanges) -> Update:
        affected_days = AffectedKeys.by(
            figures.event_date(), get_changed_rows(payments).filter(counted)
        )
        retractions = build(payments.removed).withColumns(
            {name: -col(name) for name in TOTAL_COLUMNS}
        )
        partial_totals = union_all(
            [affected_days.rows_in(table), build(payments.added), retractions]
        )
        combined = (
            filter_by_keys(partial_totals, affected_days.keys)
            .groupBy(group_keys)
            .agg(*sum_totals())
        )
        return affected_days.upsert(
            table,
            combined.filter("nb_transactions > 0").select(*group_keys, *metrics()),
        )

    return IncrementalTransform(build, update)


def _merchant_updates(
    table: Table, payments: TableChanges, merchants: TableChanges
) -> Update:
    affected_ids = AffectedKeys.by(
        "merchant_id", get_changed_rows(payments), get_changed_rows(merchants)
    )
    totals = _updated_totals(table, affected_ids, payments)
    return affected_ids.upsert(
        table,
        figures.enrich_merchant_totals(totals, affected_ids.rows_in(merchants.table)),
    )


def _total_updates(table: Table, payments: TableChanges) -> Update:
    affected_ids = AffectedKeys.by("customer_id", get_changed_rows(payments))
    return affected_ids.upsert(table, _updated_totals(table, affected_ids, payments))


def _customer_updates(
    table: Table, totals: TableChanges, history: TableChanges
) -> Update:
    affected_ids = AffectedKeys.by(
        "customer_id",
        get_changed_rows(totals),
        get_current_versions(get_changed_rows(history)),
    )
    enriched = figures.describe_customers(
        affected_ids.rows_in(totals.table), affected_ids.rows_in(history.table)
    )
    return affected_ids.upsert(table, enriched)


def get_changed_rows(changes: TableChanges) -> DataFrame:
    """Return the rows that differ before and after the changes. The table must have a unique key."""
    if changes.only_added:
        return changes.added
    row_counts = changes.touched.groupBy(changes.added.columns).agg(
        count("*").alias("_sides")
    )
    return row_counts.filter("_sides = 1")


def _updated_totals(
    table: Table, affected_ids: AffectedKeys, payments: TableChanges
) -> DataFrame:
    """Add new payments to the stored totals of the affected keys.

    If any payment was removed, the affected keys are fully recomputed, because first and last
    payment times cannot be updated by subtraction.
    """
    (key,) = affected_ids.keys.columns
    if not payments.only_added:
        return figures.lifetime_totals(
            filter_by_keys(payments.current, affected_ids.keys), key
        )
    partial_totals = union_all(
        [affected_ids.rows_in(table), figures.lifetime_totals(payments.added, key)]
    )
    return partial_totals.groupBy(key, "currency").agg(
        *sum_totals(), *time_span_aggs(*TIME_SPAN_COLUMNS)
    )
