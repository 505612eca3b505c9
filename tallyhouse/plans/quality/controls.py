"""Optional data quality controls for loading payments into Silver."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from tallyhouse.functions.metrics import MONEY_TYPE, is_success
from tallyhouse.operators.incremental import IncrementalTransform, filter_by_keys
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.sieve import KeyPrefilter
from tallyhouse.plans.quality.expectations import METRICS, expectation_metrics
from tallyhouse.plans.quality.gate import (
    HELD,
    exclude_withheld_files,
    hold_failed_files,
)
from tallyhouse.plans.quality.repair import RELEASED, replay_quarantine
from tallyhouse.plans.silver.payments import PAYMENTS, QUARANTINE, refresh_payments
from tallyhouse.plans.silver.validation import classify
from tallyhouse.sources.feeds import FEEDS, MERCHANTS, TRANSACTIONS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

OUTCOMES = "file_outcomes"


@dataclass(frozen=True)
class QualityControls:
    """Data quality options for a run, all disabled by default.

    `gate` permanently withholds files with too many rejected rows. `strict` also rejects decimal
    commas and unknown merchants. `replay` repairs quarantined rows and releases those that now pass
    validation; existing payments are then never replaced, even by an earlier duplicate.
    `expectations` writes the data quality metrics.
    """

    gate: bool = False
    strict: bool = False
    replay: bool = False
    expectations: bool = False

    def refresh_payments(self, warehouse: Warehouse) -> None:
        """Load new Bronze payments into Silver, applying the enabled controls."""
        bronze, validate = warehouse.table(TRANSACTIONS.bronze_table), classify
        if self.strict:
            merchants = warehouse.read(MERCHANTS.bronze_table)
            validate = partial(classify, reject_commas=True, known_merchants=merchants)
        if self.gate and not warehouse.table(PAYMENTS).has_absorbed(bronze.progress):
            hold_failed_files(warehouse, bronze.news_for(warehouse.table(PAYMENTS)))
        # The initial load is scanned more than once, whereas later batches are fully materialized.
        is_initial_load = not warehouse.table(PAYMENTS).partitions
        refresh_payments(
            warehouse,
            lambda df: validate(
                exclude_withheld_files(warehouse, df), store_doubtful=is_initial_load
            ),
            keep_stored=self.replay,
        )
        if self.replay:
            replay_quarantine(warehouse, validate)
        if self.expectations:
            refresh_metrics(warehouse)


def refresh_metrics(warehouse: Warehouse) -> Table:
    """Refresh the failure metrics for each expectation from the Bronze tables."""
    sources = [feed.bronze_table for feed in FEEDS]
    return IncrementalTransform(expectation_metrics).refresh(
        warehouse, METRICS, sources
    )


def refresh_file_outcomes(warehouse: Warehouse) -> Table:
    """Refresh each payment file's quality gate and replay outcomes, ordered by file name."""
    sources = [TRANSACTIONS.bronze_table, HELD, QUARANTINE, PAYMENTS, RELEASED]
    return IncrementalTransform(_file_outcomes).refresh(warehouse, OUTCOMES, sources)


def _file_outcomes(
    bronze: DataFrame,
    held: DataFrame,
    quarantine: DataFrame,
    payments: DataFrame,
    released: DataFrame,
) -> DataFrame:
    sources = {"n_bronze": bronze, "n_held": held, "n_quarantined": quarantine}
    counts = (
        df.select("_source_file", lit(1).alias(name)) for name, df in sources.items()
    )
    count_columns = [*sources, "n_silver", "n_released"]
    return (
        union_all([*counts, _silver_subtotals(payments, released)])
        .groupBy("_source_file")
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in count_columns),
            F.sum("euros").cast(MONEY_TYPE).alias("revenue_eur"),
        )
        .selectExpr(
            "_source_file",
            "n_bronze",
            "n_held",
            "n_quarantined",
            "n_silver - n_released AS n_published",
            "n_released",
            "n_bronze - n_held - n_quarantined - n_silver AS n_duplicates",
            "revenue_eur",
        )
    )


def _silver_subtotals(payments: DataFrame, released: DataFrame) -> DataFrame:
    """Compute per-file partial aggregates of `n_silver`, `n_released` and `euros` in one scan.

    Payments are grouped by file; those that may have been released are also grouped by id.
    """
    candidate_id = when(col("_caught"), col("transaction_id")).alias("transaction_id")
    revenue_eur = when(is_success() & (col("currency") == "EUR"), col("amount"))
    subtotals = materialize(
        KeyPrefilter.of(released)
        .flagged(payments, "_caught")
        .groupBy("_source_file", "_caught", candidate_id)
        .agg(count("*").alias("n_silver"), F.sum(revenue_eur).alias("euros"))
    )
    matched = filter_by_keys(subtotals.filter("_caught"), released)
    return union_all(
        [subtotals, matched.selectExpr("_source_file", "n_silver AS n_released")]
    )
