"""Payment fact table, where each row references the customer version valid at event time."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from tallyhouse.functions.dates import date_key, utc_day
from tallyhouse.operators.checks import require_no_violations, require_same_count
from tallyhouse.operators.incremental import (
    IncrementalTransform,
    AffectedKeys,
    Update,
    filter_by_keys,
)
from tallyhouse.operators.joins import null_safe_join, union_all
from tallyhouse.operators.sieve import KeyPrefilter, flag_known_with_prefilter
from tallyhouse.plans.silver.merchants import UNKNOWN_MERCHANT_ID
from tallyhouse.plans.silver.payments import PAYMENTS, read_payments
from tallyhouse.plans.star import dimensions
from tallyhouse.plans.star.dimensions import DIM_CUSTOMER, DIM_DATE, DIM_MERCHANT
from tallyhouse.plans.star.versions import (
    find_affected_payments,
    restate,
    with_customer_version,
)
from tallyhouse.session import run_together
from tallyhouse.sources.feeds import CUSTOMERS, MERCHANTS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import TableChanges, Table
from tallyhouse.sources.warehouse import Warehouse

FACTS = "fact_transactions"
DIMENSION_REF_COLUMNS = ("customer_start_at", "version_match", "dim_merchant_id")

_MEASURES = ("amount", "currency", "channel", "status")
PAYMENT_COLUMNS = (
    "transaction_id",
    "event_ts",
    "customer_id",
    "merchant_id",
    *_MEASURES,
)
FACT_COLUMNS = (
    "transaction_id",
    "date_key",
    "event_ts",
    "customer_id",
    "customer_key",
    "customer_start_at",
    "version_match",
    "merchant_id",
    "dim_merchant_id",
    *_MEASURES,
)


def with_dimension_keys(
    rows: DataFrame, customers: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Add the customer, merchant and date foreign keys to each payment."""
    merchant_key = when(col("_listed"), col("merchant_id")).otherwise(
        UNKNOWN_MERCHANT_ID
    )
    flagged = flag_known_with_prefilter(rows, merchants, "merchant_id", "_listed")
    return (
        with_customer_version(flagged, customers, ["customer_key"], spread_like=rows)
        .withColumns(
            {"date_key": date_key(utc_day("event_ts")), "dim_merchant_id": merchant_key}
        )
        .drop("_listed")
    )


def payment_facts(
    payments: DataFrame, customers: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Build exactly one fact row per payment."""
    df = payments.select(*PAYMENT_COLUMNS)
    return with_dimension_keys(df, customers, merchants).select(*FACT_COLUMNS)


def load_fact_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Materialize the payments, customer dimension and merchant dimension from an export."""
    return run_together(
        spark,
        lambda: materialize(read_payments(spark, data_dir).select(*PAYMENT_COLUMNS)),
        lambda: materialize(
            dimensions.customer_dimension(CUSTOMERS.read(spark, data_dir))
        ),
        lambda: materialize(
            dimensions.merchant_dimension(MERCHANTS.read(spark, data_dir))
        ),
    )


def refresh_star(warehouse: Warehouse) -> Table:
    """Refresh the three dimensions, then refresh and return the fact table.

    New facts are published only if they pass the referential integrity check.
    """
    warehouse.run_together(
        dimensions.refresh_dim_customer,
        dimensions.refresh_dim_merchant,
        dimensions.refresh_dim_date,
    )
    transform = IncrementalTransform(
        payment_facts, _fact_updates, partial(require_known_keys, warehouse)
    )
    facts = transform.refresh(warehouse, FACTS, [PAYMENTS, DIM_CUSTOMER, DIM_MERCHANT])
    require_same_count({"facts": facts.read(), "payments": warehouse.read(PAYMENTS)})
    return facts


def require_known_keys(warehouse: Warehouse, facts: DataFrame) -> None:
    """Raise if any non-null foreign key is missing from its dimension table."""
    keys = ["customer_key", "dim_merchant_id", "date_key"]
    fact_keys = (
        facts.groupingSets([[key] for key in keys], *keys)
        .count()
        .dropna("all", subset=keys)
    )
    dim_keys = union_all(
        [
            warehouse.read(DIM_CUSTOMER).select("customer_key"),
            warehouse.read(DIM_MERCHANT).select(
                col("merchant_id").alias("dim_merchant_id")
            ),
            warehouse.read(DIM_DATE).select("date_key"),
        ]
    )
    require_no_violations(
        {
            "keys missing from their dimension": null_safe_join(
                fact_keys, dim_keys, keys, "left_anti"
            )
        }
    )


def get_restated_facts(changes: TableChanges) -> DataFrame:
    """Return the facts whose dimension references changed, with their old and new values."""
    before = changes.removed.select("transaction_id", *DIMENSION_REF_COLUMNS)
    after = changes.added
    prefilter = KeyPrefilter.of_changes(before, after, ["transaction_id"])
    old_refs = prefilter.caught(before).select(
        "transaction_id", struct(*DIMENSION_REF_COLUMNS).alias("old")
    )
    joined = (
        prefilter.caught(after)
        .withColumn("new", struct(*DIMENSION_REF_COLUMNS))
        .join(old_refs, "transaction_id")
    )
    sides = ("old", "new")
    return joined.filter(col("old") != col("new")).select(
        "transaction_id",
        "customer_id",
        "merchant_id",
        *(
            col(side)[name].alias(f"{side}_{name}")
            for name in DIMENSION_REF_COLUMNS
            for side in sides
        ),
    )


def build_load_report(warehouse: Warehouse, before: DataFrame) -> DataFrame:
    """Return each stored fact with dimension attributes and its `load_action` since `before`."""
    compare_columns = [name for name in FACT_COLUMNS if name != "customer_key"]
    row_struct = struct(*compare_columns)
    stored = warehouse.read(FACTS)
    prefilter = KeyPrefilter.of_changes(
        before.select(compare_columns), stored, ["transaction_id"]
    )
    previous = prefilter.caught(before).select(
        "transaction_id", row_struct.alias("earlier")
    )
    load_action = (
        when(isnull("earlier"), "inserted")
        .when(col("earlier") == row_struct, "unchanged")
        .otherwise("updated")
    )
    categories = warehouse.read(DIM_MERCHANT).select("merchant_id", "category")
    joined = prefilter.caught(stored).join(previous, "transaction_id", "left")
    unchanged = prefilter.passed(stored).withColumn("load_action", lit("unchanged"))
    facts = unchanged.union(joined.select(*stored.columns, load_action))
    for dimension in (
        warehouse.read(DIM_DATE).select("date_key", "calendar_date"),
        categories.toDF("dim_merchant_id", "category"),
        warehouse.read(DIM_CUSTOMER).select("customer_key", "kyc_level"),
    ):
        facts = facts.join(dimension, dimension.columns[0], "left")
    return facts.select(
        *("transaction_id", "date_key", "calendar_date", "amount", "currency"),
        *(
            "customer_start_at",
            "version_match",
            "kyc_level",
            "dim_merchant_id",
            "category",
        ),
        "load_action",
    )


def _fact_updates(
    table: Table,
    payments: TableChanges,
    customers: TableChanges,
    merchants: TableChanges,
) -> Update:
    stored = table.read()
    # Facts reference merchants by ID, so updates to an existing merchant don't affect them.
    new_merchants = AffectedKeys.by(
        "merchant_id",
        merchants.added.join(merchants.removed, "merchant_id", "left_anti"),
    )
    unmatched = stored.filter(col("dim_merchant_id") == UNKNOWN_MERCHANT_ID)
    candidates = (
        filter_by_keys(unmatched, new_merchants.keys)
        .union(find_affected_payments(stored, customers))
        .distinct()
    )
    enrich = partial(
        with_dimension_keys, customers=customers.current, merchants=merchants.current
    )
    return restate(table, candidates, payments, enrich)
