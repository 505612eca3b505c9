"""Maintain the latest record of each merchant."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, struct, when

from tallyhouse.operators.dedup import first_per_key
from tallyhouse.operators.incremental import IncrementalTransform, AffectedKeys, Update
from tallyhouse.operators.joins import null_safe_join
from tallyhouse.sources.feeds import MERCHANT_FIELDS, MERCHANTS, PROVENANCE_COLUMNS
from tallyhouse.sources.tables import TableChanges, Table
from tallyhouse.sources.warehouse import Warehouse

MERCHANT_RECORDS = "silver_merchants"

# Placeholders used in published tables for merchants missing from the merchant feed.
UNKNOWN_MERCHANT_ID = "M-UNKNOWN"
UNKNOWN_MERCHANT_NAME = "Marchand inconnu"


def latest_merchants(bronze: DataFrame) -> DataFrame:
    """Return the most recently ingested record for each merchant id, including a null id.

    Provenance columns are kept so that records arriving later can be ranked against it.
    """
    order = [desc(name) for name in ("_ingested_at", "_source_file", *MERCHANT_FIELDS)]
    return first_per_key(
        bronze.select(*MERCHANTS.columns, *PROVENANCE_COLUMNS), ["merchant_id"], order
    )


def refresh_merchants(warehouse: Warehouse) -> Table:
    """Upsert the records added to Bronze since the last refresh."""
    transform = IncrementalTransform(latest_merchants, _upserts)
    return transform.refresh(warehouse, MERCHANT_RECORDS, [MERCHANTS.bronze_table])


def classify_merge_actions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each merchant as inserted, updated or unchanged after an upsert."""
    record = struct(*MERCHANT_FIELDS)
    previous = before.select("merchant_id", record.alias("earlier"))
    action = (
        when(col("earlier").isNull(), "inserted")
        .when(col("earlier") == record, "unchanged")
        .otherwise("updated")
    )
    return null_safe_join(after, previous, ["merchant_id"], "left").select(
        *MERCHANTS.columns, action.alias("merge_action")
    )


def _upserts(table: Table, bronze: TableChanges) -> Update:
    affected = AffectedKeys.by("merchant_id", bronze.added)
    records = affected.rows_in(table).unionByName(bronze.added.select(table.columns))
    return affected.upsert(table, latest_merchants(records))
