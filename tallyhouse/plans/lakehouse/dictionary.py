"""Build an environment's data dictionary from its stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, lit, map_from_arrays

from tallyhouse.operators.joins import union_all
from tallyhouse.plans.bronze.ingest import UNMAPPED_LINE_COLUMN
from tallyhouse.plans.gold import figures
from tallyhouse.plans.silver.customers import ERASURE_METADATA_COLUMNS, HISTORY
from tallyhouse.plans.silver.merchants import MERCHANT_RECORDS
from tallyhouse.plans.silver.payments import PAYMENTS, QUARANTINE, quarantine_report
from tallyhouse.sources.feeds import CUSTOMERS, FEEDS, MERCHANTS, TRANSACTIONS
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

TABLE_LINEAGE = {
    **{feed.bronze_table: [feed.folder] for feed in FEEDS},
    PAYMENTS: [TRANSACTIONS.bronze_table],
    QUARANTINE: [TRANSACTIONS.bronze_table],
    MERCHANT_RECORDS: [MERCHANTS.bronze_table],
    HISTORY: [CUSTOMERS.bronze_table],
    figures.DAILY_KPIS: [PAYMENTS],
    figures.MERCHANT_PERFORMANCE: [PAYMENTS, MERCHANT_RECORDS],
    figures.CUSTOMER_360: [PAYMENTS, HISTORY],
}


def build_data_dictionary(warehouse: Warehouse) -> DataFrame:
    """List each published column with its table description, lineage, PII flag and completeness."""
    return union_all(_profile_columns(warehouse.table(name)) for name in TABLE_LINEAGE)


def _profile_columns(table: Table) -> DataFrame:
    df = _read_without_internal_columns(table)
    non_null_counts = map_from_arrays(lit(df.columns), array(*map(count, df.columns)))
    pii_columns = ["full_name", "phone"]
    if table.name == CUSTOMERS.bronze_table:
        pii_columns.append("_rescued_data")
    return (
        df.agg(count("*").alias("n_rows"), non_null_counts.alias("filled"))
        .select("n_rows", explode("filled").alias("column_name", "n_filled"))
        .select(
            lit(table.name).alias("table_name"),
            "column_name",
            lit(table.description).alias("table_description"),
            lit("|".join(sorted(TABLE_LINEAGE[table.name]))).alias("built_from"),
            col("column_name").isin(pii_columns).alias("is_personal"),
            "n_rows",
            "n_filled",
        )
    )


def _read_without_internal_columns(table: Table) -> DataFrame:
    if table.name == QUARANTINE:
        return quarantine_report(table.read())
    if table.name == MERCHANT_RECORDS:
        return table.read().select(*MERCHANTS.columns)
    return table.read().drop(UNMAPPED_LINE_COLUMN, *ERASURE_METADATA_COLUMNS)
