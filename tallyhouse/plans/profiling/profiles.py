"""Raw feed profiles. Duplicate and invalid rows are included, and strings are compared exactly."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    bool_or,
    ceil,
    col,
    count,
    countDistinct,
    count_if,
    create_map,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.dates import DAY, SECOND, elapsed_micros
from tallyhouse.functions.json_lines import JsonMember, parse_json_members
from tallyhouse.functions.parsing import parse_number, parse_time
from tallyhouse.operators.checks import find_duplicate_keys
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ordered import OrderedGroups, running_max
from tallyhouse.operators.quantiles import values_at_ranks
from tallyhouse.plans.silver.customers import CUSTOMER_CHANGES
from tallyhouse.plans.silver.validation import STATUSES, classify
from tallyhouse.sources.feeds import PAYMENT_FIELDS
from tallyhouse.sources.scratch import materialize

IMPLAUSIBLE_TS_THRESHOLD = datetime(2099, 1, 1, tzinfo=UTC)


def find_duplicate_ids(payments: DataFrame) -> DataFrame:
    """Return duplicate transaction ids, including null. `n_contents` is 1 if all payloads match."""
    duplicate_ids = materialize(
        find_duplicate_keys(payments, "transaction_id").drop("count")
    )
    # Distinct counts shuffle entire rows, so compute them only for the few duplicate ids.
    return (
        lookup(payments, duplicate_ids, ["transaction_id"], "left_semi")
        .groupBy("transaction_id")
        .agg(
            count("*").alias("n_rows"),
            countDistinct("_source_file").alias("n_files"),
            countDistinct(struct(*PAYMENT_FIELDS)).alias("n_contents"),
            F.min("_ingested_at").alias("first_ingested_at"),
            F.max("_ingested_at").alias("last_ingested_at"),
        )
    )


def find_bad_amounts(payments: DataFrame) -> DataFrame:
    """Return rows whose amount is missing or contains a comma."""
    is_missing = col("amount").isNull()
    problem = when(is_missing, "missing").otherwise("comma").alias("problem")
    return payments.filter(is_missing | col("amount").contains(",")).select(
        "transaction_id", "amount", "currency", "_source_file", problem
    )


def find_future_timestamps(payments: DataFrame) -> DataFrame:
    """Return rows dated after ingestion, classified as `skew` (up to a day), `future` or `absurd`."""
    micros_ahead = elapsed_micros("_ingested_at", "event_ts_clean")
    kind = (
        when(col("event_ts_clean") >= IMPLAUSIBLE_TS_THRESHOLD, "absurd")
        .when(micros_ahead > DAY, "future")
        .otherwise("skew")
    )
    return (
        classify(payments)
        .filter(micros_ahead > 0)
        .select(
            "transaction_id",
            "event_ts",
            "_source_file",
            (micros_ahead / SECOND).alias("seconds_ahead"),
            kind.alias("kind"),
        )
    )


def find_unknown_merchants(payments: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return merchant ids in payments that are missing from the merchant feed, including null."""
    known_ids = merchants.select("merchant_id").distinct()
    return _count_rows_by(payments, "merchant_id").join(
        known_ids, "merchant_id", "left_anti"
    )


def find_orphan_customers(payments: DataFrame, changes: DataFrame) -> DataFrame:
    """Return customer ids in payments that have no INSERT in the CDC feed, including null."""
    was_inserted = bool_or(col("op").eqNullSafe("INSERT")).alias("was_inserted")
    return (
        _count_rows_by(payments, "customer_id")
        .join(changes.groupBy("customer_id").agg(was_inserted), "customer_id", "left")
        .filter("was_inserted IS NOT TRUE")
        .select(
            "customer_id",
            "n_rows",
            isnotnull("was_inserted").alias("has_other_changes"),
        )
    )


def summarize_change_order(changes: DataFrame) -> DataFrame:
    """Count each customer's changes and timestamp inversions between consecutive `seq` values."""
    valid_changes = changes.filter(CUSTOMER_CHANGES.is_usable())
    groups = OrderedGroups.plan(valid_changes, ["customer_id"], ["seq"])
    changes_by_seq = valid_changes.groupBy("customer_id", "seq").agg(
        count("*").alias("copies"), F.min(parse_time(col("changed_at"))).alias("time")
    )
    seq_and_time = when(col("time").isNotNull(), struct("seq", "time"))
    return (
        groups.before(changes_by_seq, previous=running_max(seq_and_time))
        .groupBy("customer_id")
        .agg(
            F.sum("copies").alias("n_changes"),
            count("*").alias("n_seqs"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            count_if(col("time") < col("previous.time")).alias("n_inversions"),
        )
    )


def summarize_amounts(payments: DataFrame) -> DataFrame:
    """Compute the exact five-number summary of parseable raw amounts, overall and per currency."""
    groups = create_map(lit("all"), lit(None), lit("currency"), col("currency"))
    group_keys = ["coverage", "currency"]
    # Amounts repeat often, so aggregate first and parse each raw value once per currency.
    raw_counts = payments.groupBy("currency", "amount").count()
    counts = materialize(raw_counts.withColumn("value", parse_number(col("amount"))))
    summary = values_at_ranks(
        counts.dropna(subset="value").select(
            "value", "count", explode(groups).alias(*group_keys)
        ),
        group_keys,
        min_amount=lambda n: lit(1),
        p25=lambda n: ceil(0.25 * n),
        p50=lambda n: ceil(0.5 * n),
        p75=lambda n: ceil(0.75 * n),
        max_amount=lambda n: n,
    )
    overall = payments.sparkSession.range(1, numPartitions=1).select(
        lit("all").alias("coverage")
    )
    stat_columns = summary.drop(*group_keys, "n").columns
    # Always emit the overall row, even when no amount can be parsed.
    return (
        summary.unionByName(overall, allowMissingColumns=True)
        .groupBy(group_keys)
        .agg(
            F.max("n").alias("n_amounts"),
            *(F.max(name).alias(name) for name in stat_columns)
        )
        .fillna({"n_amounts": 0})
    )


def has_expected_status() -> Column:
    """Return a condition that is true for an allowed status and false otherwise, even for null."""
    return col("status").isin(*STATUSES).eqNullSafe(True)


def count_by_status(payments: DataFrame) -> DataFrame:
    """Count rows by status and flag whether each status is expected."""
    return _count_rows_by(payments, "status").withColumn(
        "is_expected", has_expected_status()
    )


def get_file_time_ranges(payments: DataFrame) -> DataFrame:
    """Return each file's event time range and whether it overlaps earlier files."""
    valid_event_ts = when(col("is_valid"), col("event_ts_clean"))
    file_ranges = materialize(
        classify(payments)
        .groupBy("_source_file")
        .agg(
            F.min("event_ts").alias("min_ts"),
            F.max("event_ts").alias("max_ts"),
            F.min(valid_event_ts).alias("first_event_at"),
            F.max(valid_event_ts).alias("last_event_at"),
        )
    )
    return (
        OrderedGroups.plan(file_ranges, [], ["_source_file"])
        .before(file_ranges, reached=running_max(col("last_event_at")))
        .withColumn("overlaps_earlier", expr("(first_event_at < reached) IS TRUE"))
        .drop("reached")
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """List the keys and JSON types in archived lines per folder, with their first and last file.

    A field is new if it is absent from the folder's first parseable file, regardless of type.
    """
    # Add a null sentinel field to every object; its first file is also the folder's first file.
    field_names = array_append(array_distinct("keys"), lit(None).cast("string"))
    fields = materialize(
        parse_json_members(lines, "line_text")
        .withColumn("field_name", explode(field_names))
        .withColumn("json_type", JsonMember(col("field_name")).json_type())
        .groupBy("folder", "field_name", "json_type", "file_name")
        .count()
        .groupBy("folder", "field_name", "json_type")
        .agg(
            F.sum("count").alias("n_lines"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
    )
    is_named = col("field_name").isNotNull()
    folders = fields.filter(~is_named).select(
        "folder", col("first_file").alias("folder_start")
    )
    field_first_file = F.min("first_file").over(
        Window.partitionBy("folder", "field_name")
    )
    return (
        lookup(fields.filter(is_named), folders, ["folder"])
        .withColumn("is_new_field", field_first_file > col("folder_start"))
        .drop("folder_start")
    )


def _count_rows_by(payments: DataFrame, column: str) -> DataFrame:
    return payments.groupBy(column).agg(count("*").alias("n_rows"))
