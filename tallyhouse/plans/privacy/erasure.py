"""Permanently erase the PII of closed accounts, preserving all other data."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from tallyhouse.functions.parsing import extract_field_from_malformed_json
from tallyhouse.operators.history import START_COLUMN
from tallyhouse.operators.joins import flag_known, lookup, union_all
from tallyhouse.operators.ordered import OrderedGroups, running_sum
from tallyhouse.operators.sieve import KeyPrefilter
from tallyhouse.plans.bronze.ingest import UNMAPPED_LINE_COLUMN, get_added_columns
from tallyhouse.plans.gold.figures import CUSTOMER_360
from tallyhouse.plans.privacy.roles import ROLES, view_table
from tallyhouse.plans.silver import customers
from tallyhouse.plans.silver.customers import CUSTOMER_CHANGES, ERASURE, HISTORY
from tallyhouse.plans.star.dimensions import DIM_CUSTOMER
from tallyhouse.session import run_together
from tallyhouse.sources.feeds import CUSTOMER_FIELDS, CUSTOMERS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import WritePlan, Table
from tallyhouse.sources.warehouse import Warehouse

PERSONAL_COLUMNS = ("full_name", "phone", "_rescued_data", UNMAPPED_LINE_COLUMN)
PERSONAL_TABLES = (
    CUSTOMERS.bronze_table,
    customers.CUSTOMER_QUARANTINE,
    HISTORY,
    customers.LATEST_CHANGES,
    DIM_CUSTOMER,
    CUSTOMER_360,
    *map(view_table, ROLES),
)


class IncompleteErasureError(Exception):
    """The tables were erased, but stale `folders` from earlier runs may still contain PII."""

    def __init__(self, folders: Sequence[str]):
        super().__init__(
            "\n".join(["delete these folders to complete the erasure:", *folders])
        )
        self.folders = folders


def get_closed_customers(changes: DataFrame) -> DataFrame:
    """Return the customers whose latest change is a delete, which excludes reopened accounts."""
    latest_change = F.max(struct("seq", CUSTOMER_CHANGES.deletes().alias("is_delete")))
    by_customer = changes.filter(CUSTOMER_CHANGES.is_usable()).groupBy("customer_id")
    return (
        by_customer.agg(latest_change.alias("newest"))
        .filter("newest.is_delete")
        .select("customer_id")
    )


def erase_closed_customers(warehouse: Warehouse) -> DataFrame:
    """Null out the PII columns of closed accounts in all tables, and return their customer ids.

    Erasure is idempotent and does not remove or merge rows, either now or in a later refresh. The
    tables must be up to date. Raises `IncompleteErasureError` if an earlier copy remains.
    """
    existing_tables = [
        table for table in map(warehouse.table, PERSONAL_TABLES) if table.version
    ]
    warehouse.require_caught_up(*existing_tables)
    change_log = warehouse.table(CUSTOMERS.bronze_table)
    history = warehouse.table(HISTORY)
    closed_ids = materialize(get_closed_customers(change_log.read()))
    added_fields = customers.get_added_fields(history.read()) if history.version else []
    erase_table = partial(
        _erase,
        closed=closed_ids,
        owners=KeyPrefilter.of(closed_ids.toDF("_owner")),
        carried=added_fields,
    )
    run_together(
        warehouse.spark, *(partial(erase_table, table) for table in existing_tables)
    )
    if stale_folders := [
        folder for table in existing_tables for folder in table.purge()
    ]:
        raise IncompleteErasureError(stale_folders)
    return closed_ids


def with_erased_flag(history: DataFrame, change_log: DataFrame) -> DataFrame:
    """Add an `erased` column indicating whether the change that created each version was erased."""
    if ERASURE not in change_log.columns:
        return history.withColumn("erased", lit(False))
    erased_changes = (
        customers.configure_change_log(change_log)
        .winners(change_log)
        .filter(isnotnull(ERASURE))
    )
    erased_versions = erased_changes.select(
        "customer_id", col("seq").alias(START_COLUMN), ERASURE
    )
    joined = history.join(erased_versions, ["customer_id", START_COLUMN], "left")
    return joined.select(*history.columns, isnotnull(ERASURE).alias("erased"))


def _erase(
    table: Table, closed: DataFrame, owners: KeyPrefilter, carried: Sequence[str]
) -> None:
    # Columns added by the source have not been reviewed, so treat them as PII.
    added_columns, owner_id = (
        carried if table.name in (HISTORY, CUSTOMER_360) else []
    ), col("customer_id")
    if "_rescued_data" in table.columns:
        added_columns = get_added_columns(table, CUSTOMERS)
        # A truncated line has no parsed columns, but its raw text may still contain a customer id.
        owner_id = coalesce(
            owner_id, extract_field_from_malformed_json("_rescued_data", "customer_id")
        )
    pii_columns = [
        name for name in (*PERSONAL_COLUMNS, *added_columns) if name in table.columns
    ]
    is_change_log = table.name == CUSTOMERS.bronze_table
    is_pending = coalesce(*pii_columns).isNotNull()
    if is_change_log:
        is_pending = isnull(ERASURE) if ERASURE in table.columns else lit(True)

    pending = table.read().filter(is_pending).withColumn("_owner", owner_id)
    # These rows contain PII, so stage them where the post-erasure purge will delete them.
    candidates = table.stage(owners.caught(pending).drop("_owner")).withColumn(
        "_owner", owner_id
    )
    flagged = flag_known(candidates, closed.toDF("_owner"), "_owner", "_due").drop(
        "_owner"
    )
    if partitions := table.partitions_of(flagged.filter("_due")):
        flagged = flagged.filter(table.partition.isin(partitions))
        if is_change_log:
            to_erase = _with_ranks(flagged.filter("_due"), carried).withColumn(
                ERASURE, lit(table.version)
            )
            flagged = union_all([flagged.filter("NOT _due"), to_erase])
        redacted_columns = {name: when(~col("_due"), col(name)) for name in pii_columns}
        erased = flagged.withColumns(redacted_columns).drop("_due")
        stored = owners.flagged(
            table.read(partitions).withColumn("_owner", owner_id), "_caught"
        )
        unchanged = stored.filter(~(col("_caught") & is_pending)).drop(
            "_owner", "_caught"
        )
        table.replace(partitions, WritePlan(unchanged, erased), is_upkeep=True)


def _with_ranks(changes: DataFrame, carried: Sequence[str]) -> DataFrame:
    """Rank each customer's distinct records. Unlike a hash, a rank cannot leak the values."""

    def with_rank(df: DataFrame, rank_column: str, fields: Sequence[str]) -> DataFrame:
        records = changes.select("customer_id", *fields).distinct()
        ordered_groups = OrderedGroups.plan(records, ["customer_id"], fields)
        return lookup(
            df,
            ordered_groups.before(records, **{rank_column: running_sum(lit(1))}),
            records.columns,
        )

    without_metadata = changes.drop(*customers.ERASURE_METADATA_COLUMNS)
    ranked = with_rank(without_metadata, customers.RECORD_RANK, CUSTOMER_FIELDS)
    if not carried:
        return ranked.withColumn(customers.FULL_RECORD_RANK, col(customers.RECORD_RANK))
    return with_rank(ranked, customers.FULL_RECORD_RANK, [*CUSTOMER_FIELDS, *carried])
