"""Reconcile the landed files and the stored tables to detect data loss or double counting.

Each check evaluates a condition over a set of units: files, ids or currencies. It returns one row
per distinct `unit`, with `holds` indicating whether that unit passed.
"""

from collections.abc import Callable, Hashable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, lit, when, zeroifnull

from tallyhouse.functions.hashing import null_safe_hash
from tallyhouse.operators.history import (
    END_COLUMN,
    START_COLUMN,
    find_overlapping_periods,
)
from tallyhouse.operators.incremental import without
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.sieve import KeyPrefilter
from tallyhouse.plans.quality import reconcile
from tallyhouse.plans.quality.controls import QualityControls
from tallyhouse.plans.quality.gate import WITHHELD, exclude_withheld_files
from tallyhouse.plans.silver.customers import (
    HISTORY,
    get_added_fields,
    customer_history,
)
from tallyhouse.plans.silver.payments import (
    PAYMENTS,
    QUARANTINE,
    clean_payments_low_shuffle,
    get_rejected_rows,
)
from tallyhouse.plans.silver.validation import classify
from tallyhouse.session import run_together
from tallyhouse.sources.feeds import CUSTOMERS, FEEDS, TRANSACTIONS, Feed
from tallyhouse.sources.landing import find_unexpected_files
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.summaries import SummaryCache
from tallyhouse.sources.warehouse import Warehouse

FINDINGS = "audit_findings"
UNEXPECTED_FILE = "stray_file"
AUDIT_CHECKS = (
    "raw_bronze",
    "bronze_silver",
    "no_duplicates",
    "customer_changes",
    "no_overlap",
    *reconcile.REVENUE_CHECKS,
)

_ROUTING_SOURCES = (TRANSACTIONS.bronze_table, WITHHELD, PAYMENTS, QUARANTINE)
_REVENUE_SOURCES = (PAYMENTS, HISTORY, *reconcile.REVENUE_TABLES.values())


def audit(
    warehouse: Warehouse,
    landing_dir: str,
    controls: QualityControls = QualityControls(),
    summaries: SummaryCache | None = None,
) -> DataFrame:
    """Return one row per check, with counts of checked and failed units and a `holds` flag.

    Failing units are written to `audit_findings`, along with any files in subfolders of the feed
    folders, which are never ingested. Audited tables are not modified. `controls` must match those
    used by the pipeline runs.

    Audits that share `summaries` recompute only the results that depend on a changed table. Landed
    files are not versioned, so every audit rereads them.
    """
    summaries = summaries or SummaryCache()
    get_cached = partial(summaries.of, warehouse)
    routing_check = (
        _check_row_completeness
        if controls.strict or controls.replay
        else _check_row_routing
    )
    checks = (
        lambda: materialize(
            _summarize_check(warehouse, _check_files_ingested, landing_dir, summaries)
        ),
        lambda: get_cached(
            _ROUTING_SOURCES, _summarize_check, routing_check, summaries
        ),
        lambda: get_cached([PAYMENTS], _summarize_check, _check_unique_ids),
        lambda: get_cached(
            [CUSTOMERS.bronze_table, HISTORY],
            _summarize_check,
            _check_history_matches_log,
        ),
        lambda: get_cached([HISTORY], _summarize_check, _check_no_version_overlap),
        lambda: get_cached(
            _REVENUE_SOURCES, _summarize_check, _check_revenue_reconciles, summaries
        ),
    )
    results = union_all(run_together(warehouse.spark, *checks))
    unexpected_files = union_all(
        find_unexpected_files(warehouse.spark, landing_dir, feed) for feed in FEEDS
    )
    failures = results.filter("NOT holds").select("proof", "unit")
    warehouse.table(FINDINGS).overwrite(
        failures.union(unexpected_files.select(lit(UNEXPECTED_FILE), "path"))
    )
    check_names = warehouse.spark.tvf.explode(lit(list(AUDIT_CHECKS))).toDF("proof")
    failed_count = zeroifnull(F.sum(when(~col("holds"), col("count"))))
    return (
        union_all([results, check_names])
        .groupBy("proof")
        .agg(
            zeroifnull(F.sum("count")).alias("n_checked"),
            failed_count.alias("n_failed"),
        )
        .withColumn("holds", col("n_failed") == 0)
    )


def _summarize_check(
    warehouse: Warehouse, check: Callable[..., DataFrame], *args: Hashable
) -> DataFrame:
    failing_unit = when(~col("holds"), col("unit")).alias("unit")
    return check(warehouse, *args).groupBy("proof", "holds", failing_unit).count()


def _evaluate_check(
    df: DataFrame, check_name: str, unit: Column | str, condition: str
) -> DataFrame:
    return df.select(lit(check_name), unit, expr(condition)).toDF(
        "proof", "unit", "holds"
    )


def _get_bronze_counts(
    warehouse: Warehouse, summaries: SummaryCache, feed: Feed
) -> DataFrame:
    return summaries.of(warehouse, [feed.bronze_table], reconcile.bronze_per_file, feed)


def _check_files_ingested(
    warehouse: Warehouse, landing_dir: str, summaries: SummaryCache
) -> DataFrame:
    """Reconcile landed files with Bronze, ignoring files since removed from the landing folder."""
    bronze_counts = {
        feed: _get_bronze_counts(warehouse, summaries, feed) for feed in FEEDS
    }
    files = reconcile.reconcile_raw_to_bronze(
        warehouse, landing_dir, bronze_counts
    ).filter("n_lines > 0")
    return _evaluate_check(
        files, "raw_bronze", concat_ws("/", "folder", "file_name"), "verdict = 'ok'"
    )


def _count_rows_per_file(**counted: DataFrame) -> DataFrame:
    counts = (
        reconcile.aggregate_per_file(df, **{name: count("*")})
        for name, df in counted.items()
    )
    return union_all(counts)


def _stored_counts_per_file(warehouse: Warehouse) -> DataFrame:
    return _count_rows_per_file(
        silver=warehouse.read(PAYMENTS), quarantined=warehouse.read(QUARANTINE)
    )


def _expected_counts_per_file(warehouse: Warehouse) -> DataFrame:
    bronze = exclude_withheld_files(
        warehouse, warehouse.read(TRANSACTIONS.bronze_table)
    )
    return _count_rows_per_file(
        kept=clean_payments_low_shuffle(bronze),
        rejected=get_rejected_rows(classify(bronze)),
    )


def _check_payment_files(
    warehouse: Warehouse,
    summaries: SummaryCache,
    condition: str,
    reference_counts: DataFrame,
) -> DataFrame:
    stored_counts = summaries.of(
        warehouse, [PAYMENTS, QUARANTINE], _stored_counts_per_file
    )
    files = reconcile.combine_file_counts(
        _get_bronze_counts(warehouse, summaries, TRANSACTIONS),
        stored_counts,
        reference_counts,
    )
    return _evaluate_check(
        files.filter("n_bronze > 0"), "bronze_silver", "_source_file", condition
    )


def _check_row_routing(
    warehouse: Warehouse, summaries: SummaryCache | None = None
) -> DataFrame:
    summaries = summaries or SummaryCache()
    expected_counts = summaries.of(
        warehouse, [TRANSACTIONS.bronze_table, WITHHELD], _expected_counts_per_file
    )
    return _check_payment_files(
        warehouse,
        summaries,
        "silver = kept AND quarantined = rejected",
        expected_counts,
    )


def _check_row_completeness(warehouse: Warehouse, summaries: SummaryCache) -> DataFrame:
    """Check that each file's rows are accounted for in Silver or the quarantine.

    Strict rules and replays depend on when a row arrived, so exact routing cannot be verified.
    """
    bronze = exclude_withheld_files(
        warehouse, warehouse.read(TRANSACTIONS.bronze_table)
    )
    unpublished = without(bronze, warehouse.read(PAYMENTS).select("transaction_id"))
    condition = "unpublished <= quarantined AND silver + quarantined <= admitted"
    reference_counts = _count_rows_per_file(admitted=bronze, unpublished=unpublished)
    return _check_payment_files(warehouse, summaries, condition, reference_counts)


def _check_unique_ids(warehouse: Warehouse) -> DataFrame:
    ids = warehouse.read(PAYMENTS).select("transaction_id")
    duplicate_filter = KeyPrefilter.of_repeats(ids, ids.columns)
    unique_ids = duplicate_filter.passed(ids).withColumn("count", lit(1))
    id_counts = unique_ids.union(
        duplicate_filter.caught(ids).groupBy("transaction_id").count()
    )
    return _evaluate_check(id_counts, "no_duplicates", "transaction_id", "count = 1")


def _check_history_matches_log(warehouse: Warehouse) -> DataFrame:
    change_log = warehouse.read(CUSTOMERS.bronze_table)
    actual = warehouse.read(HISTORY)

    def hash_with_sign(versions: DataFrame, sign: int) -> DataFrame:
        row_hash = null_safe_hash(actual.columns).alias("content")
        return versions.select("customer_id", row_hash, lit(sign).alias("net"))

    expected = customer_history(change_log, get_added_fields(actual))
    logged_ids = change_log.select("customer_id", lit(0).alias("net")).dropna()
    customers = (
        union_all([hash_with_sign(expected, 1), hash_with_sign(actual, -1), logged_ids])
        .groupBy("customer_id", "content")
        .agg(F.sum("net").alias("net"))
        .groupBy("customer_id")
        .agg(
            expr("every(net = 0) AS agrees"), expr("any(content IS NULL) AS is_logged")
        )
    )
    return _evaluate_check(
        customers.filter("is_logged"), "customer_changes", "customer_id", "agrees"
    )


def _check_no_version_overlap(warehouse: Warehouse) -> DataFrame:
    versions = warehouse.read(HISTORY)
    overlapping = find_overlapping_periods(
        versions, "customer_id", START_COLUMN, END_COLUMN
    )
    combined = union_all([versions.select("customer_id"), overlapping])
    overlap_counts = combined.groupBy("customer_id").agg(
        count(START_COLUMN).alias("n_overlaps")
    )
    return _evaluate_check(
        overlap_counts, "no_overlap", "customer_id", "n_overlaps = 0"
    )


def _check_revenue_reconciles(
    warehouse: Warehouse, summaries: SummaryCache
) -> DataFrame:
    silver_revenue = summaries.of(
        warehouse, [PAYMENTS, HISTORY], reconcile.silver_revenue
    )
    revenue = materialize(
        reconcile.revenue_per_layer(warehouse, silver_revenue).filter("in_silver")
    )
    checks = reconcile.REVENUE_CHECKS.items()
    return union_all(
        _evaluate_check(revenue, check_name, "currency", condition)
        for check_name, condition in checks
    )
