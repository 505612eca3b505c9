"""Join the payment and customer streams using the customer version valid at payment time."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tallyhouse.operators.incremental import IncrementalTransform, Update
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.silver.payments import PAYMENTS, route_payments
from tallyhouse.plans.silver.validation import classify
from tallyhouse.plans.star.dimensions import DIM_CUSTOMER, refresh_dim_customer
from tallyhouse.plans.star.versions import (
    find_affected_payments,
    restate,
    with_customer_version,
)
from tallyhouse.session import run_together
from tallyhouse.sources.feeds import CUSTOMERS
from tallyhouse.sources.streams import process_available_batches
from tallyhouse.sources.tables import TableChanges, Progress, Table
from tallyhouse.sources.warehouse import Warehouse

ENRICHED = "enriched_transactions"
ENRICHMENT_COLUMNS = ("city", "kyc_level")


def stream_enriched_payments(
    warehouse: Warehouse, bronze: DataFrame, changes: DataFrame
) -> None:
    """Enrich payments with the customer versions known so far, and restate them on late changes.

    The two streams run as one query with one checkpoint, so they stop and resume together.
    """
    streams = {"payment": bronze, "change": changes}
    combined = union_all(
        df.select(struct("*").alias(name)) for name, df in streams.items()
    )

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        def select_feed(name: str) -> DataFrame:
            return batch_df.filter(col(name).isNotNull()).select(f"{name}.*")

        def apply_payments() -> None:
            route_payments(
                warehouse,
                classify(select_feed("payment")),
                progress,
                raw=select_feed("payment"),
            )

        def apply_changes() -> None:
            warehouse.table(CUSTOMERS.bronze_table).append(
                select_feed("change"), progress
            )
            refresh_dim_customer(warehouse)

        run_together(warehouse.spark, apply_payments, apply_changes)
        IncrementalTransform(_enrich, _restate_enriched_payments).refresh(
            warehouse, ENRICHED, [PAYMENTS, DIM_CUSTOMER]
        )

    process_available_batches(combined, warehouse.checkpoint(ENRICHED), process_batch)


def _enrich(payments: DataFrame, customers: DataFrame) -> DataFrame:
    df = payments.select("transaction_id", "customer_id", "event_ts")
    return with_customer_version(df, customers, ENRICHMENT_COLUMNS)


def _restate_enriched_payments(
    table: Table, payments: TableChanges, customers: TableChanges
) -> Update:
    enrich = partial(
        with_customer_version, customers=customers.current, columns=ENRICHMENT_COLUMNS
    )
    return restate(
        table, find_affected_payments(table.read(), customers), payments, enrich
    )
