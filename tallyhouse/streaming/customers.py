"""Apply a stream of customer CDC events, which may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.plans.silver.customers import (
    CUSTOMER_CHANGES,
    LATEST_CHANGES,
    refresh_customers,
    upsert_latest_changes,
)
from tallyhouse.sources.feeds import CUSTOMER_FIELDS, CUSTOMERS
from tallyhouse.sources.streams import process_available_batches
from tallyhouse.sources.tables import Progress
from tallyhouse.sources.warehouse import Warehouse


def stream_history(warehouse: Warehouse, changes: DataFrame) -> None:
    """Append each batch of changes to Bronze and rebuild the history of the affected customers."""

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        warehouse.table(CUSTOMERS.bronze_table).append(batch_df, progress)
        refresh_customers(warehouse)

    process_available_batches(
        changes, warehouse.checkpoint("customer_history"), process_batch
    )


def stream_latest_state(warehouse: Warehouse, changes: DataFrame) -> None:
    """Upsert the latest change for each customer; read the result with `get_current_customers`.

    A delete leaves a tombstone with its `seq`, so that a stale update cannot recreate
    the customer.
    """
    table = warehouse.table(LATEST_CHANGES)

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        table.replace(*upsert_latest_changes(table, batch_df), progress)

    process_available_batches(
        changes, warehouse.checkpoint(LATEST_CHANGES), process_batch
    )


def get_current_customers(warehouse: Warehouse) -> DataFrame:
    """Return the latest record for each open account, with its sequence number as `last_seq`."""
    open_accounts = warehouse.read(LATEST_CHANGES).filter(~CUSTOMER_CHANGES.deletes())
    return open_accounts.select(
        "customer_id", *CUSTOMER_FIELDS, col("seq").alias("last_seq")
    )
