"""Point-in-time joins of payments to customer versions, and restatement of the stored results."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    isnotnull,
    lit,
    posexplode,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tallyhouse.functions.hashing import null_safe_hash
from tallyhouse.operators.asof import asof_join
from tallyhouse.operators.history import START_COLUMN
from tallyhouse.operators.incremental import Update, without
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.sieve import KeyPrefilter
from tallyhouse.sources.feeds import CUSTOMER_FIELDS
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import TableChanges, WritePlan, Table

_MIN_TIMESTAMP = -(2**63)


def with_customer_version(
    payments: DataFrame,
    customers: DataFrame,
    columns: Sequence[str],
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Add `customer_start_at`, `version_match` and `columns` from the version valid at event time.

    `version_match` is `exact`, or the reason the other columns are null: `unknown_customer`,
    `before_first` or `after_close`. For `spread_like`, see `asof_join`.
    """
    version = struct(START_COLUMN, "valid_to", *columns).alias("_version")
    versions = customers.select(
        "customer_id", col("valid_from").alias("event_ts"), version
    )
    # Null-timestamp sentinel rows sort first, separating `before_first` from `unknown_customer`.
    sentinels = customers.select("customer_id")
    states = union_all([versions, sentinels]).withColumn("_known", lit(True))
    match_status = (
        when(col("_known").isNull(), "unknown_customer")
        .when(col("_version").isNull(), "before_first")
        .when(col("_version.valid_to") <= col("event_ts"), "after_close")
        .otherwise("exact")
    )
    valid_version = when(match_status == "exact", col("_version"))
    return asof_join(payments, states, ["customer_id"], "event_ts", spread_like).select(
        *payments.columns,
        valid_version[START_COLUMN].alias("customer_start_at"),
        match_status.alias("version_match"),
        *(valid_version[name].alias(name) for name in columns),
    )


def find_affected_payments(stored: DataFrame, customers: TableChanges) -> DataFrame:
    """Return the stored payments made at or after their customer's earliest effective change.

    A change effective today never reprocesses history, even for a hot key. Each version emits three
    markers: a minimum-timestamp sentinel for the customer's existence, `valid_from` and `valid_to`.
    The earliest marker found on only one side of the diff is where the change takes effect.
    """
    markers = array(
        lit(_MIN_TIMESTAMP), unix_micros("valid_from"), unix_micros("valid_to")
    )
    version_hash = when(
        col("mark") > 0, null_safe_hash([START_COLUMN, *CUSTOMER_FIELDS])
    )
    sides = enumerate([customers.removed, customers.added])
    first_changes = materialize(
        union_all(versions.withColumn("side", lit(side)) for side, versions in sides)
        .select("*", posexplode(markers).alias("mark", "time"))
        .groupBy("customer_id", "mark", "time", version_hash)
        .agg(
            F.min("side").alias("side"),
            (F.min("side") == F.max("side")).alias("differs"),
        )
        .filter("differs")
        .groupBy("customer_id")
        .agg(
            F.min("time").alias("_since"), expr("any(mark = 0 AND side = 1) AS _is_new")
        )
    )
    # Both predicates use literals, so they are pushed down and the scan skips most older payments.
    (min_change_ts,) = first_changes.filter("NOT _is_new").agg(F.min("_since")).first()
    may_be_affected = (col("version_match") == "unknown_customer") | (
        min_change_ts == _MIN_TIMESTAMP
    )
    if min_change_ts not in (None, _MIN_TIMESTAMP):
        may_be_affected |= col("event_ts") >= timestamp_micros(lit(min_change_ts))
    # Most changes are later than every stored payment, so those customers can be skipped.
    candidates = stored.filter(may_be_affected)
    (max_event_ts,) = candidates.agg(F.max(unix_micros("event_ts"))).first()
    backdated = first_changes.filter(col("_since") <= lit(max_event_ts))
    candidates = KeyPrefilter.of(backdated.select("customer_id")).caught(candidates)
    affected = lookup(candidates, backdated, ["customer_id"], "inner")
    return affected.filter(unix_micros("event_ts") >= col("_since")).select(
        stored.columns
    )


def restate(
    table: Table,
    candidates: DataFrame,
    payments: TableChanges,
    enrich: Callable[[DataFrame], DataFrame],
) -> Update:
    """Plan an update of enriched payments that rewrites only the day partitions with stale rows.

    `candidates` are the stored rows whose dimensions have changed. They are passed through `enrich`
    along with the new payments, and those whose values are unchanged are not updated.
    """
    columns = candidates.columns
    input_columns = [name for name in columns if name in payments.added.columns]
    remaining = candidates.join(payments.removed, "transaction_id", "left_anti")
    stored = materialize(remaining).select(
        *input_columns, struct(columns).alias("_stored")
    )
    enriched = enrich(union_all([stored, payments.added.select(input_columns)]))
    changed = materialize(
        enriched.filter(~col("_stored").eqNullSafe(struct(columns))).select(
            *columns, isnotnull("_stored").alias("_moved")
        )
    )
    stale = changed.filter("_moved").drop("_moved")
    if not payments.only_added:
        deleted = table.read().join(payments.removed, "transaction_id", "left_semi")
        stale = stale.unionByName(deleted)
    upserts = changed.drop("_moved")
    in_place = not table.layout.sort_by and table.can_take_in_place(upserts)
    if not (partitions := table.partitions_of(stale)):
        return [], WritePlan(upserts) if in_place else upserts
    stale_ids = stale.select("transaction_id")
    existing = table.read(partitions)
    prefilter = KeyPrefilter.of(stale_ids)
    unaffected = prefilter.passed(existing)
    false_positives = without(prefilter.caught(existing), stale_ids)
    if in_place:
        return partitions, WritePlan(unaffected.unionByName(upserts), false_positives)
    return partitions, WritePlan(unaffected, false_positives.unionByName(upserts))
