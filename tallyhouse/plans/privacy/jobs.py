"""Jobs that mask or erase PII."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import flag_known, union_all
from tallyhouse.plans.bronze.ingest import load_export
from tallyhouse.plans.privacy.erasure import erase_closed_customers
from tallyhouse.plans.privacy.roles import publish_views
from tallyhouse.plans.silver.customers import (
    HISTORY,
    customer_history,
    refresh_customers,
)
from tallyhouse.sources.feeds import CUSTOMERS
from tallyhouse.sources.warehouse import Warehouse


def pii_masked(
    spark: SparkSession, data_dir: str, secret: str = "demo-secret"
) -> DataFrame:
    """Publish a masked view of the customer history per role, and return the union of all three.

    The default secret is for demonstrations only.
    """
    warehouse = Warehouse.fresh(spark)
    warehouse.table(HISTORY).overwrite(
        customer_history(CUSTOMERS.read(spark, data_dir))
    )
    return union_all(view.read() for view in publish_views(warehouse, secret))


def closed_customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts' PII from the stored change log and history.

    Names and phone numbers are removed, including from files that are no longer in use. The
    versions themselves are kept to preserve referential integrity with the facts. Returns the
    history with an `erased` flag.
    """
    warehouse = Warehouse.fresh(spark)
    load_export(warehouse, data_dir, CUSTOMERS)
    refresh_customers(warehouse)
    closed_ids = erase_closed_customers(warehouse)
    return flag_known(warehouse.read(HISTORY), closed_ids, "customer_id", "erased")
