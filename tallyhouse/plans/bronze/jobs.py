"""Bronze jobs: ingestion of the archived landing files and table maintenance."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, countDistinct, lit, xxhash64

from tallyhouse.operators.joins import union_all
from tallyhouse.plans.bronze import compaction
from tallyhouse.plans.bronze.ingest import extract_added_values, ingest, ingest_all
from tallyhouse.sources.feeds import (
    CUSTOMERS,
    FEEDS,
    MERCHANTS,
    TRANSACTIONS,
    Feed,
    read_landing_lines,
)
from tallyhouse.sources.replay import (
    LandingReplay,
    compute_delivery_cutoffs,
    restore_landing,
)
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

RESUME_AT = datetime(2026, 1, 8, tzinfo=UTC)


def bronze_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the payment files and return one row per non-blank line, including malformed lines.

    Values are stored as strings and malformed lines keep their raw text, so Silver can always be
    rebuilt with updated rules and bad source data cannot fail ingestion.
    """
    return _ingest_and_read(spark, data_dir, TRANSACTIONS)


def bronze_customers_cdc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the customer CDC files, keeping a non-integer `seq` as rescued data.

    Duplicate and stale changes stay in the log, from which any customer's history can be rebuilt.
    """
    return _ingest_and_read(spark, data_dir, CUSTOMERS)


def bronze_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the merchant files as is, including duplicate merchants.

    Deduplication happens in Silver.
    """
    return _ingest_and_read(spark, data_dir, MERCHANTS)


def bronze_resume(
    spark: SparkSession, data_dir: str, resume_at: datetime = RESUME_AT
) -> DataFrame:
    """Ingest all feeds in three separate runs and report which run ingested each file.

    The first run sees the files that landed before `resume_at`, the second sees all files, and
    the third sees no new files. A file ingested twice would appear under two runs.
    """
    replay = LandingReplay(read_landing_lines(spark, data_dir), [resume_at])
    path = Warehouse.fresh(spark).path

    def run_ingest(run_no: int, landing_dir: str) -> DataFrame:
        warehouse = Warehouse(spark, path)
        versions = [warehouse.table(feed.bronze_table).version for feed in FEEDS]
        return union_all(
            table.changes_since(version).added.select(
                lit(feed.folder).alias("folder"),
                col("_source_file").alias("file_name"),
                lit(run_no).alias("run_no"),
                "_rescued_data",
            )
            for feed, version, table in zip(
                FEEDS, versions, ingest_all(warehouse, landing_dir)
            )
        )

    runs = [
        run_ingest(1, replay.deliver()),
        run_ingest(2, replay.deliver()),
        run_ingest(3, replay.landing_dir),
    ]
    return (
        union_all(runs)
        .groupBy("folder", "file_name", "run_no")
        .agg(count("*").alias("n_rows"), count("_rescued_data").alias("n_rescued"))
    )


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest payments into a table that predates `device_os` and return the added columns' values.

    The files arrive in several batches, and ingestion resumes from its saved state for each one.
    """
    feed = replace(
        TRANSACTIONS, columns=tuple(c for c in TRANSACTIONS.columns if c != "device_os")
    )
    lines = read_landing_lines(spark, data_dir, feed)
    path = Warehouse.fresh(spark).path
    for landing_dir in LandingReplay(
        lines, compute_delivery_cutoffs(lines.select("landed_at"))
    ):
        table = ingest(Warehouse(spark, path), landing_dir, feed)
    return extract_added_values(table, feed)


def bronze_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = compaction.TARGET_FILE_BYTES
) -> DataFrame:
    """Write the payment feed as one small file per source file, compact it, and report daily stats.

    Frequent ingestion creates many small files that slow down reads. The report gives each day's
    row count and its file counts before and after compaction.
    """
    warehouse = Warehouse.fresh(spark)
    table = warehouse.table(TRANSACTIONS.bronze_table)
    table.replace(
        [], TRANSACTIONS.read(spark, data_dir), file_per=xxhash64("_source_file")
    )
    files_before = materialize(compaction.count_files_per_day(table, "files_before"))
    compaction.compact(warehouse, table.name, target_bytes)
    daily_stats = (
        table.read()
        .groupBy(compaction.ingest_date())
        .agg(
            count("*").alias("n_rows"),
            countDistinct("_source_file").alias("n_source_files"),
            count("_rescued_data").alias("n_rescued"),
        )
    )
    files_after = compaction.count_files_per_day(table, "files_after")
    return daily_stats.join(files_before, "ingest_date").join(
        files_after, "ingest_date"
    )


def _ingest_and_read(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    table = ingest(Warehouse.fresh(spark), restore_landing(spark, data_dir, feed), feed)
    return table.read().select(*feed.bronze_columns)
