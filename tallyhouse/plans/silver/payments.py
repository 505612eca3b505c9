"""Split raw payment rows into valid, deduplicated payments and a quarantine of rejected rows."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators.checks import find_duplicate_keys, require_no_violations
from tallyhouse.operators.dedup import first_per_key
from tallyhouse.operators.incremental import filter_by_keys, without
from tallyhouse.operators.sieve import KeyPrefilter
from tallyhouse.operators.skew import get_hot_key_threshold
from tallyhouse.plans.silver.seen_ids import find_stored_duplicates
from tallyhouse.plans.silver.validation import classify, reasons_as_text
from tallyhouse.session import run_together
from tallyhouse.sources.catalog import BY_INGESTION_DAY
from tallyhouse.sources.feeds import PAYMENT_FIELDS, PROVENANCE_COLUMNS, TRANSACTIONS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import WritePlan, Progress, Table
from tallyhouse.sources.warehouse import Warehouse

PAYMENTS = "silver_transactions"
QUARANTINE = "silver_transactions_quarantine"

_VALIDATION_COLUMNS = (
    "amount_clean",
    "event_ts_clean",
    "is_valid",
    "rejection_reasons",
)


def get_valid_rows(classified: DataFrame) -> DataFrame:
    """Return the valid rows with typed amount and timestamp, without deduplicating them."""
    typed_columns = {"amount": col("amount_clean"), "event_ts": col("event_ts_clean")}
    valid = classified.filter("is_valid").withColumns(typed_columns)
    return valid.select(*TRANSACTIONS.columns, *PROVENANCE_COLUMNS)


def get_rejected_rows(classified: DataFrame) -> DataFrame:
    """Return the invalid rows with their rejection reasons, keeping raw values for later repair."""
    invalid = classified.filter("NOT is_valid")
    return invalid.select(*TRANSACTIONS.bronze_columns, "rejection_reasons")


def quarantine_report(quarantine: DataFrame) -> DataFrame:
    """Select the validated columns, rejection reasons and provenance of rejected rows."""
    validated_columns = (
        "transaction_id",
        "customer_id",
        "merchant_id",
        "amount",
        "status",
        "event_ts",
    )
    return quarantine.select(*validated_columns, reasons_as_text(), *PROVENANCE_COLUMNS)


def first_copies(valid: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the earliest ingested row. File name and content break ties."""
    order = ["_ingested_at", "_source_file", *PAYMENT_FIELDS]
    return first_per_key(valid, ["transaction_id"], order)


def clean_payments(bronze: DataFrame) -> DataFrame:
    """Validate and then deduplicate payments, so an invalid row never displaces a valid one."""
    return first_copies(get_valid_rows(classify(bronze)))


def clean_payments_low_shuffle(bronze: DataFrame) -> DataFrame:
    """Like `clean_payments`, but shuffle full rows only for duplicate ids. Needs a cheap scan."""
    unique_rows, candidates = _split_unique_and_duplicates(
        classify(bronze), KeyPrefilter.of_repeats(bronze, ["transaction_id"])
    )
    return unique_rows.unionByName(first_copies(candidates))


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported feed and return its cleaned payments."""
    return clean_payments(TRANSACTIONS.read(spark, data_dir))


def filter_new_payments(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop already stored ids from a small batch. The semi join avoids shuffling all stored ids."""
    join_keys = ["transaction_id"]
    existing_ids = stored.select(join_keys).join(batch, join_keys, "left_semi")
    return batch.join(existing_ids, join_keys, "left_anti")


def require_unique_ids(payments: DataFrame) -> None:
    """Raise if any transaction id is duplicated."""
    candidates = KeyPrefilter.of_repeats(payments, ["transaction_id"]).caught(payments)
    require_no_violations(
        {
            "transaction ids stored twice": find_duplicate_keys(
                candidates, "transaction_id"
            )
        }
    )


def merge_payments(
    table: Table,
    valid: DataFrame,
    progress: Progress | None = None,
    keep_stored: bool = False,
    unique_rows: DataFrame | None = None,
    in_place: bool = True,
) -> Table:
    """Merge valid rows into a table, keeping the earliest row per id across all history.

    New ids are appended. A day partition is rewritten only if an incoming duplicate was ingested
    no later than the stored row, and never with `keep_stored`. `valid` should be cheap to read.

    `unique_rows` are additional valid rows whose ids are unique within the batch. They are never
    shuffled by id, and with `in_place` they are not shuffled by partition either.
    """

    def add_unique_rows(rows: DataFrame) -> DataFrame | WritePlan:
        if not unique_rows:
            return rows
        return (
            WritePlan(unique_rows, rows) if in_place else unique_rows.unionByName(rows)
        )

    rows = first_copies(valid)
    if table.has_absorbed(progress) or not table.partitions:
        return table.append(add_unique_rows(rows), progress, require_unique_ids)
    may_replace = lit(not keep_stored) & (col("_ingested_at") <= col("_stored_at"))
    incoming = valid.groupBy("transaction_id").agg(
        F.min("_ingested_at").alias("_ingested_at")
    )
    if unique_rows:
        incoming = incoming.union(unique_rows.select(incoming.columns))
    duplicates = materialize(
        find_stored_duplicates(table, incoming).withColumn("may_win", may_replace)
    )
    if unique_rows:
        prefilter = KeyPrefilter.of(duplicates.select("transaction_id"))
        unique_rows, candidates = prefilter.passed(unique_rows), prefilter.caught(
            unique_rows
        )
        valid, rows = valid.unionByName(candidates), rows.unionByName(candidates)
    rows = rows.join(duplicates, "transaction_id", "left_anti")
    conflicts = duplicates.filter("may_win")
    days = [day for (day,) in conflicts.select("_stored_in").distinct().collect()]
    if days:
        ids = conflicts.select("transaction_id")
        stored = table.read(days)
        resolved = first_copies(filter_by_keys(stored.unionByName(valid), ids))
        rows = rows.unionByName(resolved).unionByName(without(stored, ids))
    return table.replace(days, add_unique_rows(rows), progress)


def route_payments(
    warehouse: Warehouse,
    classified: DataFrame,
    progress: Progress | None = None,
    keep_stored: bool = False,
    raw: DataFrame | None = None,
) -> Table:
    """Route newly classified rows to the payments or quarantine table and return the former.

    Incremental batches are parsed once and materialized. The initial load may cover all history,
    so parsing it once per target table is cheaper than copying it. Given `raw`, the same rows
    before classification, it too can find duplicate ids cheaply and shuffle only their rows. When
    it is written in place, a single scan finds both the duplicate and the rejected rows.
    """
    payments = warehouse.table(PAYMENTS)
    if payments.partitions and not payments.has_absorbed(progress):
        raw = classified = materialize(
            classified.select(*TRANSACTIONS.bronze_columns, *_VALIDATION_COLUMNS)
        )
    unique_rows, valid, invalid, in_place = (
        None,
        get_valid_rows(classified),
        get_rejected_rows(classified),
        False,
    )
    # Under any other layout, a row's partition may depend on its parsed values.
    is_partitioned_by_day = payments.layout.partition == BY_INGESTION_DAY.partition
    if raw and is_partitioned_by_day and not payments.has_absorbed(progress):
        in_place = payments.can_take_in_place(raw)
        if in_place or raw.count() > get_hot_key_threshold(warehouse.spark):
            prefilter = KeyPrefilter.of_repeats(raw, ["transaction_id"])
            unique_rows, valid = _split_unique_and_duplicates(classified, prefilter)
            # Materialized duplicates are densely packed, and only an in-place write reads
            # input splits small enough to sort.
            if in_place and not payments.partitions:
                remaining = materialize(
                    _get_duplicates_and_rejects(classified, prefilter)
                )
                valid, invalid = get_valid_rows(remaining), get_rejected_rows(remaining)
    run_together(
        warehouse.spark,
        lambda: merge_payments(
            payments, valid, progress, keep_stored, unique_rows, in_place
        ),
        lambda: warehouse.table(QUARANTINE).append(invalid, progress),
    )
    return payments


def absorb_export(warehouse: Warehouse, data_dir: str) -> Table:
    """Bootstrap the payments and quarantine tables from the exported feed, bypassing Bronze."""
    rows = TRANSACTIONS.read(warehouse.spark, data_dir)
    return route_payments(warehouse, classify(rows), {TRANSACTIONS.export: 1}, raw=rows)


def refresh_payments(
    warehouse: Warehouse,
    validate: Callable[[DataFrame], DataFrame] = classify,
    keep_stored: bool = False,
) -> Table:
    """Validate and load rows added to Bronze since the last refresh; return the payments table.

    A failed run may have updated only one of the two tables. The quarantine then resumes from its
    own checkpoint, and payments from the older of the two, which is safe as merging is idempotent.
    """
    bronze = warehouse.table(TRANSACTIONS.bronze_table)
    payments = warehouse.table(PAYMENTS)
    quarantine = warehouse.table(QUARANTINE)
    payments_checkpoint, quarantine_checkpoint = (
        table.absorbed.get(bronze.name, 0) for table in (payments, quarantine)
    )
    raw = bronze.changes_since(min(payments_checkpoint, quarantine_checkpoint)).added
    classified = validate(raw)
    if payments_checkpoint == quarantine_checkpoint:
        return route_payments(warehouse, classified, bronze.progress, keep_stored, raw)
    merge_payments(payments, materialize(get_valid_rows(classified)), None, keep_stored)
    quarantine.append(
        get_rejected_rows(validate(bronze.news_for(quarantine))), bronze.progress
    )
    return payments.record(bronze.progress)


def _split_unique_and_duplicates(
    classified: DataFrame, repeats: KeyPrefilter
) -> tuple[DataFrame, DataFrame]:
    """Split valid rows into definitely unique rows and possible duplicates, using `repeats`."""
    return get_valid_rows(repeats.passed(classified)), get_valid_rows(
        repeats.caught(classified)
    )


def _get_duplicates_and_rejects(
    classified: DataFrame, repeats: KeyPrefilter
) -> DataFrame:
    """Return the possible duplicates and invalid rows in a single scan."""
    rows = repeats.flagged(classified, "_may_repeat").filter(
        "_may_repeat OR NOT is_valid"
    )
    return rows.select(*TRANSACTIONS.bronze_columns, *_VALIDATION_COLUMNS)
