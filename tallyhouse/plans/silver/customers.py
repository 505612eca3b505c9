"""Build the SCD Type 2 history and latest state of each customer account from the CDC feed."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tallyhouse.functions.metrics import RATE_COLUMNS, TIME_SPAN_COLUMNS, TOTAL_COLUMNS
from tallyhouse.operators.checks import require_no_violations
from tallyhouse.operators.history import (
    END_COLUMN,
    START_COLUMN,
    ChangeLog,
    find_overlapping_periods,
)
from tallyhouse.operators.incremental import IncrementalTransform, AffectedKeys, Update
from tallyhouse.plans.bronze.ingest import get_added_columns
from tallyhouse.session import run_together
from tallyhouse.sources.feeds import CUSTOMER_FIELDS, CUSTOMERS
from tallyhouse.sources.tables import TableChanges, Check, Table
from tallyhouse.sources.warehouse import Warehouse

HISTORY = "silver_customers"
CUSTOMER_QUARANTINE = "silver_customers_set_aside"
LATEST_CHANGES = "customers_latest_change"

# Metadata that replaces erased personal data in the change log: the erasure number, and the
# record's rank within its customer, excluding and including fields added by the source.
# This preserves the order and distinctness of erased changes, so rebuilds never merge versions.
ERASURE_METADATA_COLUMNS = ERASURE, RECORD_RANK, FULL_RECORD_RANK = (
    "_erasure",
    "_rank",
    "_full_rank",
)

_SCHEMA_EVOLUTION_MARKER = {"new fields": 1}
_VIEW_COLUMNS = {"currency", *TOTAL_COLUMNS, *RATE_COLUMNS, *TIME_SPAN_COLUMNS}

CUSTOMER_CHANGES = ChangeLog(
    key="customer_id",
    sequence="seq",
    attributes=CUSTOMER_FIELDS,
    is_delete="op = 'DELETE'",
    precedence=("op IS DISTINCT FROM 'UPDATE'", "_ingested_at", "changed_at"),
)


def configure_change_log(changes: DataFrame, added: Sequence[str] = ()) -> ChangeLog:
    """Return the `ChangeLog` for these changes. Ingestion ties go to the change erased first."""
    change_log = replace(CUSTOMER_CHANGES, attributes=(*CUSTOMER_FIELDS, *added))
    if ERASURE not in changes.columns:
        return change_log
    *arrival_order, event_time = change_log.precedence
    return replace(
        change_log,
        attributes=(
            ERASURE,
            FULL_RECORD_RANK if added else RECORD_RANK,
            *change_log.attributes,
        ),
        precedence=(*arrival_order, f"{ERASURE} IS NULL", ERASURE, event_time),
    )


def customer_history(
    changes: DataFrame, added: Sequence[str] = (), time: Column | None = None
) -> DataFrame:
    """Return one row per account version. A delete closes a version; the account may reopen.

    `added` columns are also tracked as attributes. For `time`, see `ChangeLog.history`.
    """
    return (
        configure_change_log(changes, added)
        .history(changes, time)
        .drop(*ERASURE_METADATA_COLUMNS)
    )


def get_added_fields(history: DataFrame) -> list[str]:
    """Return the history's attribute columns that are not in the base schema."""
    return sorted(
        set(history.columns)
        - {"customer_id", *CUSTOMER_FIELDS, START_COLUMN, END_COLUMN}
    )


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the current record of each open account."""
    return history.filter(col(END_COLUMN).isNull()).drop(START_COLUMN, END_COLUMN)


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return each customer's latest change. Deletes stay as tombstones to block stale updates."""
    nulled_on_delete = {
        name: when(~CUSTOMER_CHANGES.deletes(), col(name)) for name in CUSTOMER_FIELDS
    }
    rows = changes.select(*CUSTOMERS.columns, "_ingested_at")
    return CUSTOMER_CHANGES.latest(rows).withColumns(nulled_on_delete)


def upsert_latest_changes(table: Table, changes: DataFrame) -> Update:
    """Return the update that upserts new changes into a `latest_changes` table."""
    rows = changes.filter(CUSTOMER_CHANGES.is_usable()).select(
        *CUSTOMERS.columns, "_ingested_at"
    )
    if not table.version:
        return [], latest_changes(rows)
    affected = AffectedKeys.by("customer_id", rows)
    return affected.upsert(
        table, latest_changes(affected.rows_in(table).unionByName(rows))
    )


def require_consistent(history: DataFrame) -> None:
    """Raise if a customer has overlapping versions, including multiple open versions."""
    overlapping = find_overlapping_periods(
        history, "customer_id", START_COLUMN, END_COLUMN
    )
    require_no_violations({"overlapping customer versions": overlapping})


def change_log_derivation(
    build: Callable[[DataFrame], DataFrame], check: Check
) -> IncrementalTransform:
    """Return a transform that rebuilds only the customers with new changes from the change log.

    The stored versions are not sufficient: a late-arriving change can turn an earlier no-op into a
    real change. Only the affected customers' buckets are read and written.
    """

    def rebuild_affected(table: Table, log: TableChanges) -> Update:
        affected = AffectedKeys.by(
            "customer_id", log.added.filter(CUSTOMER_CHANGES.is_usable())
        )
        return affected.upsert(table, build(affected.rows_in(log.table)))

    return IncrementalTransform(build, rebuild_affected, check)


def refresh_customers(warehouse: Warehouse, carry_new_fields: bool = False) -> Table:
    """Apply new Bronze changes to the history and quarantine those missing an id or `seq`.

    `carry_new_fields` enables schema evolution for this and all later runs: every new source column
    becomes a history attribute, unless its name collides with a customer view column.
    """
    log, quarantine, history = map(
        warehouse.table, (CUSTOMERS.bronze_table, CUSTOMER_QUARANTINE, HISTORY)
    )
    build = customer_history
    if carry_new_fields or history.has_absorbed(_SCHEMA_EVOLUTION_MARKER):
        build = partial(
            build, added=sorted(set(get_added_columns(log, CUSTOMERS)) - _VIEW_COLUMNS)
        )
        if not history.has_absorbed(_SCHEMA_EVOLUTION_MARKER):
            progress = {**log.progress, **_SCHEMA_EVOLUTION_MARKER}
            history.overwrite(build(log.read()), progress, require_consistent)
    invalid = log.news_for(quarantine).filter(~CUSTOMER_CHANGES.is_usable())
    run_together(
        warehouse.spark,
        lambda: change_log_derivation(build, require_consistent).refresh(
            warehouse, HISTORY, [log.name]
        ),
        lambda: quarantine.append(invalid, log.progress),
    )
    return history


def refresh_latest_changes(warehouse: Warehouse) -> Table:
    """Incrementally refresh each customer's latest change from Bronze."""
    transform = IncrementalTransform(
        latest_changes, lambda table, log: upsert_latest_changes(table, log.added)
    )
    return transform.refresh(warehouse, LATEST_CHANGES, [CUSTOMERS.bronze_table])
