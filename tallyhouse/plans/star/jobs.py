"""Jobs that build, restate and cluster the star schema."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.bronze.ingest import ingest_all, load_export
from tallyhouse.plans.silver.payments import (
    PAYMENTS,
    clean_payments_low_shuffle,
    read_payments,
)
from tallyhouse.plans.star import dimensions, layout
from tallyhouse.plans.star.facts import (
    FACTS,
    load_fact_inputs,
    payment_facts,
    refresh_star,
    get_restated_facts,
)
from tallyhouse.session import run_together
from tallyhouse.sources.catalog import BY_DAY_AND_MERCHANT
from tallyhouse.sources.feeds import CUSTOMERS, MERCHANTS, TRANSACTIONS
from tallyhouse.sources.replay import restore_landing
from tallyhouse.sources.tables import Layout
from tallyhouse.sources.warehouse import Warehouse, store_result


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension, with stable surrogate keys and validity intervals.

    The history is ordered by `seq`; the intervals let payments join to it by timestamp.
    """
    versions = dimensions.customer_dimension(CUSTOMERS.read(spark, data_dir))
    return store_result(
        dimensions.DIM_CUSTOMER, versions, check=dimensions.require_sound_versions
    )


def dim_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant dimension: one row per merchant, plus an unknown member.

    Unmatched payments reference the unknown member, so an inner join drops no facts.
    """
    merchants = dimensions.merchant_dimension(MERCHANTS.read(spark, data_dir))
    return store_result(dimensions.DIM_MERCHANT, merchants)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, covering every day from the first payment to the last.

    Reports join to it to show days without payments, and to group by quarter or ISO week.
    """
    return store_result(
        dimensions.DIM_DATE, dimensions.date_dimension(read_payments(spark, data_dir))
    )


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full star schema and return its facts, one per payment.

    Each fact references the customer version valid at event time. Facts without a matching version
    are retained, with the reason in `version_match`.
    """
    return refresh_star(_warehouse_with_sources(spark, data_dir)).read()


def fact_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate facts for late-arriving customer and merchant records and return the changed rows.

    Each row has its old and new dimension references, to explain changes in published segments.
    """
    warehouse, landing_dir = run_together(
        spark,
        lambda: _warehouse_with_sources(spark, data_dir),
        lambda: restore_landing(spark, data_dir, CUSTOMERS, MERCHANTS),
    )
    published_version = refresh_star(warehouse).version
    ingest_all(warehouse, landing_dir, [CUSTOMERS, MERCHANTS])
    return get_restated_facts(refresh_star(warehouse).changes_since(published_version))


def fact_clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facts clustered by day and merchant, then run four benchmark queries on them.

    Most queries filter on a few days or one merchant, so they can skip most of the table.
    """
    facts = payment_facts(*load_fact_inputs(spark, data_dir))
    return layout.run_benchmark_queries(
        store_result(FACTS, facts, layout=BY_DAY_AND_MERCHANT)
    )


def fact_layout_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the files, bytes and time that clustering saves for each benchmark query.

    Clustering adds a shuffle to every write, so the savings need to justify it. On small tables
    they may not.
    """
    facts = store_result(FACTS, payment_facts(*load_fact_inputs(spark, data_dir)))
    return layout.compare_layouts(
        facts, store_result(FACTS, facts, layout=BY_DAY_AND_MERCHANT)
    )


def _warehouse_with_sources(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse, loading payments and customer and merchant dimensions concurrently."""
    warehouse = Warehouse.fresh(spark, {PAYMENTS: Layout()})

    def write_dimensions() -> None:
        load_export(warehouse, data_dir, CUSTOMERS, MERCHANTS)
        warehouse.run_together(
            dimensions.refresh_dim_customer, dimensions.refresh_dim_merchant
        )

    def write_payments() -> None:
        payments = clean_payments_low_shuffle(TRANSACTIONS.read(spark, data_dir))
        warehouse.table(PAYMENTS).overwrite(payments)

    run_together(spark, write_payments, write_dimensions)
    return warehouse
