"""Monitor rejected and late rows over sliding ingestion-time windows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, window

from tallyhouse.operators.incremental import AffectedKeys
from tallyhouse.plans.silver.validation import LATE_ARRIVAL, classify
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.streams import process_available_batches
from tallyhouse.sources.tables import Progress
from tallyhouse.sources.warehouse import Warehouse

MONITOR = "quality_monitor"
WINDOW_DURATION = "24 hours"
SLIDE_DURATION = "6 hours"
ALARM_THRESHOLD_PERCENT = 3

# Rows are pre-aggregated before the shuffle, and state grows by four rows a day at any volume, so
# a few state store partitions are enough and no watermark is needed.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def compute_windowed_quality(
    bronze: DataFrame, alarm_percent: float = ALARM_THRESHOLD_PERCENT
) -> DataFrame:
    """Count total, rejected, malformed and late rows per sliding window, and set an alarm flag."""
    is_valid = col("is_valid")
    return (
        classify(bronze)
        .groupBy(window("_ingested_at", WINDOW_DURATION, SLIDE_DURATION))
        .agg(
            count("*").alias("n_rows"),
            count_if(~is_valid).alias("n_rejected"),
            count_if(isnull("transaction_id")).alias("n_malformed"),
            count_if(is_valid & LATE_ARRIVAL.is_broken()).alias("n_late"),
        )
        .select(col("window.start").alias("period_start"), "*")
        .drop("window")
        .withColumn("alarm", 100 * col("n_rejected") > alarm_percent * col("n_rows"))
    )


def stream_quality(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Upsert the windows updated by each batch, including open ones, into the monitoring table.

    Running counts are kept in streaming state and never expire, so late rows are always counted.
    """

    def process_batch(windows: DataFrame, progress: Progress) -> None:
        windows = materialize(windows)
        table = warehouse.table(MONITOR)
        table.replace(
            *AffectedKeys(windows.select("period_start")).upsert(table, windows),
            progress
        )

    process_available_batches(
        compute_windowed_quality(bronze),
        warehouse.checkpoint(MONITOR),
        process_batch,
        "update",
        _SMALL_STATE_SETTINGS,
    )
