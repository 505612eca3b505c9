"""Process newly landed files through Bronze, Silver and Gold.

Every step is idempotent: it resumes from stored state and is a no-op if already up to date. To
recover from a failure at any point, rerun the pipeline.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from tallyhouse.functions.metrics import MONEY_TYPE, is_success
from tallyhouse.operators.checks import IntegrityError
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.bronze.ingest import ingest_all
from tallyhouse.plans.fraud.refresh import AlertConfig
from tallyhouse.plans.gold import figures
from tallyhouse.plans.gold.refresh import refresh_gold, refresh_merchant_daily
from tallyhouse.plans.quality.controls import QualityControls
from tallyhouse.plans.silver.customers import (
    HISTORY,
    refresh_customers,
    refresh_latest_changes,
)
from tallyhouse.plans.silver.merchants import MERCHANT_RECORDS, refresh_merchants
from tallyhouse.plans.silver.payments import PAYMENTS, QUARANTINE
from tallyhouse.plans.star.dimensions import refresh_dim_customer
from tallyhouse.plans.star.facts import refresh_star
from tallyhouse.sources.feeds import FEEDS
from tallyhouse.sources.warehouse import Warehouse

ENVIRONMENTS = ("dev", "prod")
LAYERS = {
    "bronze": tuple(feed.bronze_table for feed in FEEDS),
    "silver": (PAYMENTS, QUARANTINE, MERCHANT_RECORDS, HISTORY),
    "gold": (figures.DAILY_KPIS, figures.MERCHANT_PERFORMANCE, figures.CUSTOMER_360),
}


@dataclass(frozen=True)
class PipelineOptions:
    """Optional pipeline features beyond the tables in `LAYERS`. All are disabled by default.

    `new_customer_fields` propagates new source fields to the history and the customer view.
    `customer_marts` maintains `dim_customer` and each account's latest state. `star` maintains the
    full star schema and the daily merchant metrics. `alerting` maintains the fraud tables.
    """

    controls: QualityControls = QualityControls()
    new_customer_fields: bool = False
    customer_marts: bool = False
    star: bool = False
    alerting: AlertConfig | None = None


def open_environment(spark: SparkSession, root: str, environment: str) -> Warehouse:
    """Open an environment's warehouse. Tables and checkpoints are isolated per environment."""
    if environment not in ENVIRONMENTS:
        raise ValueError(
            f"the environment must be one of {ENVIRONMENTS}, not {environment!r}"
        )
    return Warehouse(spark, f"{root}/{environment}")


def run(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    environment: str = "dev",
    options: PipelineOptions = PipelineOptions(),
) -> Warehouse:
    """Bring an environment up to date. A failure stops the run before the next layer."""
    return run_on_warehouse(
        open_environment(spark, root, environment), landing_dir, options
    )


def run_on_warehouse(
    warehouse: Warehouse, landing_dir: str, options: PipelineOptions = PipelineOptions()
) -> Warehouse:
    """Run the pipeline on a warehouse that is already open."""
    ingest_all(warehouse, landing_dir)
    return publish(warehouse, options)


def publish(
    warehouse: Warehouse, options: PipelineOptions = PipelineOptions()
) -> Warehouse:
    """Refresh all tables downstream of Bronze."""
    refresh_silver(warehouse, options)
    steps = [refresh_gold]
    if options.customer_marts:
        steps.append(refresh_latest_changes)
    if options.star or options.customer_marts:
        steps.append(_refresh_star_and_daily if options.star else refresh_dim_customer)
    if options.alerting:
        steps.append(options.alerting.refresh)
    warehouse.run_together(*steps)
    return warehouse


def refresh_silver(
    warehouse: Warehouse, options: PipelineOptions = PipelineOptions()
) -> None:
    """Refresh each feed's Silver table from its Bronze table, running the feeds concurrently."""
    customer_step = partial(
        refresh_customers, carry_new_fields=options.new_customer_fields
    )
    warehouse.run_together(
        options.controls.refresh_payments, customer_step, refresh_merchants
    )


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return each stored table's row count and, where applicable, its revenue in euros."""

    def summarize_table(layer: str, name: str) -> DataFrame:
        is_euro = col("currency") == "EUR"
        revenue_eur = lit(None)
        if layer == "gold":
            revenue_eur = F.sum(when(is_euro, col("revenue")))
        elif name == PAYMENTS:
            revenue_eur = F.sum(when(is_euro & is_success(), col("amount")))
        return warehouse.read(name).agg(
            lit(name).alias("table_name"),
            lit(layer).alias("layer"),
            count("*").alias("n_rows"),
            revenue_eur.cast(MONEY_TYPE).alias("revenue_eur"),
        )

    return union_all(
        summarize_table(layer, name)
        for layer, names in LAYERS.items()
        for name in names
    )


def _refresh_star_and_daily(warehouse: Warehouse) -> None:
    _, merchant_daily = warehouse.run_together(refresh_star, refresh_merchant_daily)
    (aggregated_count,) = (
        merchant_daily.read().agg(zeroifnull(F.sum("nb_transactions"))).first()
    )
    if aggregated_count != (silver_count := warehouse.read(PAYMENTS).count()):
        raise IntegrityError(
            f"the daily merchant figures count {aggregated_count} of {silver_count} payments"
        )
