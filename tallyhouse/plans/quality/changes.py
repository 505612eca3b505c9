"""Quality checks and outcome counts for the customer CDC feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, isnotnull, lit, when

from tallyhouse.operators import history
from tallyhouse.operators.checks import require_no_violations
from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.ordered import OrderedGroups, running_max
from tallyhouse.plans.bronze.compaction import ingest_date
from tallyhouse.plans.silver.customers import CUSTOMER_CHANGES, get_current_versions

_OUTCOMES = {
    history.OPENS_VERSION: "opened_version",
    history.CLOSES_VERSION: "closed_account",
}


def find_stale_changes(changes: DataFrame) -> DataFrame:
    """Return changes that arrived after a higher `seq` (`newest_seq`) for the same customer.

    Rows that arrived together are ordered by `seq`, so they never make each other stale.
    """
    arrival_order = ["_ingested_at", "_source_file", "seq"]
    events = changes.filter(CUSTOMER_CHANGES.is_usable()).select(
        "customer_id", "op", *arrival_order
    )
    return (
        OrderedGroups.plan(events, ["customer_id"], arrival_order)
        .before(events, newest_seq=running_max(col("seq")))
        .filter("newest_seq > seq")
        .select("customer_id", "seq", "op", "_source_file", "newest_seq")
    )


def with_opened_version(changes: DataFrame, versions: DataFrame) -> DataFrame:
    """Add `opens_version`: whether a version of the customer starts at the change's `seq`."""
    version_starts = versions.select(
        "customer_id", col(history.START_COLUMN).alias("seq"), history.START_COLUMN
    )
    joined = lookup(changes, version_starts, ["customer_id", "seq"])
    return joined.select(
        *changes.columns, isnotnull(history.START_COLUMN).alias("opens_version")
    )


def validate_current_versions(changes: DataFrame, versions: DataFrame) -> None:
    """Raise unless the current versions match each customer's latest change, excluding deletes."""
    current = get_current_versions(versions)
    latest = CUSTOMER_CHANGES.latest(changes).filter(~CUSTOMER_CHANGES.deletes())
    combined = current.union(latest.select(current.columns))
    unmatched = combined.groupBy(current.columns).count().filter(col("count") != 2)
    require_no_violations(
        {"open versions that differ from the newest change": unmatched}
    )


def count_change_outcomes(changes: DataFrame) -> DataFrame:
    """Count change rows by ingestion date and outcome. Each row has exactly one outcome.

    Usable rows default to `lost_tie`. Each row kept by deduplication then adds 1 to its effect and
    subtracts 1 from `lost_tie`, which accounts for identical rows without assigning row numbers.
    """
    default_outcome = (
        when(col("customer_id").isNull(), "no_key")
        .when(col("seq").isNull(), "no_seq")
        .otherwise("lost_tie")
    )
    received = changes.select(
        ingest_date(), default_outcome.alias("outcome"), lit(1).alias("n")
    )
    count_deltas = create_map(col("effect"), lit(1), lit("lost_tie"), lit(-1))
    effects = CUSTOMER_CHANGES.effects(changes).replace(_OUTCOMES, subset="effect")
    return (
        union_all(
            [
                received,
                effects.select(
                    ingest_date(), explode(count_deltas).alias("outcome", "n")
                ),
            ]
        )
        .groupBy("ingest_date", "outcome")
        .agg(F.sum("n").alias("n_changes"))
        .filter("n_changes > 0")
    )
