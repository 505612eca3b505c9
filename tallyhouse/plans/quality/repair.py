"""Recover data from quarantined payments and malformed lines."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    replace,
    struct,
    substring_index,
    translate,
    trim,
    when,
)

from tallyhouse.functions.parsing import extract_field_from_malformed_json
from tallyhouse.operators.incremental import filter_by_keys
from tallyhouse.operators.joins import flag_known
from tallyhouse.plans.silver.payments import (
    PAYMENTS,
    QUARANTINE,
    get_valid_rows,
    first_copies,
)
from tallyhouse.plans.silver.seen_ids import find_stored_duplicates
from tallyhouse.plans.silver.validation import STATUSES, classify
from tallyhouse.sources.feeds import Feed
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

RELEASED = "released_transactions"


def normalize_formatting(rows: DataFrame) -> DataFrame:
    """Fix unambiguous formatting errors: status padding and case, amount thousands separators."""
    amount = replace("amount", lit(" "))
    has_decimal_point = substring_index(amount, ",", -1).contains(".")
    status = col("status")
    normalized_status = translate(trim(status), ascii_lowercase, ascii_uppercase)
    return rows.withColumns(
        {
            "status": when(status.isin(*STATUSES), status).otherwise(normalized_status),
            "amount": when(has_decimal_point, replace(amount, lit(","))).otherwise(
                amount
            ),
        }
    )


def replay_quarantine(
    warehouse: Warehouse, validate: Callable[[DataFrame], DataFrame] = classify
) -> DataFrame:
    """Move quarantined rows that are valid after repair to Silver and return the inserted payments.

    Existing payments are never replaced, and rows that still fail keep their raw values. Silver is
    written before the quarantine, so an interrupted replay loses no data and a rerun completes it.
    """
    payments, quarantine, released = map(
        warehouse.table, (PAYMENTS, QUARANTINE, RELEASED)
    )
    released.create("transaction_id string, _source_file string")
    rows = quarantine.read()
    revalidated = validate(
        normalize_formatting(rows.withColumn("_as_sent", struct(rows.columns)))
    )
    recovered = materialize(first_copies(get_valid_rows(revalidated)))
    if recovered.isEmpty():
        return recovered
    existing_ids = find_stored_duplicates(payments, recovered.select("transaction_id"))
    inserted = materialize(recovered.join(existing_ids, "transaction_id", "left_anti"))
    released.append(inserted.select(released.columns))
    payments.append(inserted)
    quarantine.overwrite(revalidated.filter("NOT is_valid").select("_as_sent.*"))
    return inserted


def get_rescued_lines(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return rescued lines with their extracted ids, flagging ids also seen in well-formed rows."""
    malformed = materialize(
        bronze.filter(col("_rescued_data").isNotNull()).select(
            lit(feed.export).alias("feed"),
            "_source_file",
            "_rescued_data",
            extract_field_from_malformed_json("_rescued_data", feed.id_column).alias(
                "salvaged_id"
            ),
        )
    )
    well_formed = bronze.filter(col("_rescued_data").isNull())
    well_formed = well_formed.select(col(feed.id_column).alias("salvaged_id"))
    # Malformed rows are rare, so filter to their ids first to avoid shuffling all the others.
    matched_ids = filter_by_keys(
        well_formed, malformed.select("salvaged_id").distinct()
    )
    return flag_known(malformed, matched_ids, "salvaged_id", "seen_intact")
