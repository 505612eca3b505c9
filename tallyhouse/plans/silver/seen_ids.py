"""Index of stored payment ids, bucketed so that joining a new batch does not shuffle the index.

The index lags behind the payments table and is updated on every read. After a failure or a
partition overwrite it may contain an id twice; the earliest entry then matches the stored row. It
never contains an id that is missing from the table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from tallyhouse.sources.buckets import bucket_count, read_buckets, write_buckets
from tallyhouse.sources.tables import MIN_ROWS_PER_FILE, Table

_KEY = "transaction_id"
_LISTED = "ids listed"
_EDITION = "id list edition"
_BUCKETS = "id list buckets"


def find_stored_duplicates(payments: Table, incoming: DataFrame) -> DataFrame:
    """Return incoming rows whose id is stored, with its `_stored_at` and `_stored_in` partition."""
    return (
        _seen_ids(payments)
        .join(incoming, _KEY)
        .groupBy(incoming.columns)
        .agg(F.min("_stored_at"), min_by("_stored_in", "_stored_at"))
        .toDF(*incoming.columns, "_stored_at", "_stored_in")
    )


def reset_seen_ids(payments: Table) -> None:
    """Start a new id index. Must be called before deleting payments."""
    payments.record({_EDITION: payments.version, _LISTED: 0})


def _seen_ids(payments: Table) -> DataFrame:
    metadata, (latest_version,) = payments.absorbed, payments.progress.values()
    buckets = metadata.get(_BUCKETS) or bucket_count(payments.spark)
    path = f"{payments.folder.path}/ids/edition-{metadata.get(_EDITION, 0)}-in-{buckets}-buckets"
    new_ids = payments.changes_since(metadata.get(_LISTED, 0)).added.select(
        _KEY,
        col("_ingested_at").alias("_stored_at"),
        payments.partition.alias("_stored_in"),
    )
    if metadata.get(_LISTED, -1) < latest_version:
        write_buckets(_repartition_for_buckets(new_ids, buckets), path, _KEY, buckets)
        payments.record({_LISTED: latest_version, _BUCKETS: buckets})
    return read_buckets(payments.spark, path, new_ids.schema, _KEY, buckets)


def _repartition_for_buckets(ids: DataFrame, buckets: int) -> DataFrame:
    """Coalesce so each task can fill a file per bucket; repartition if there are too few ids."""
    num_tasks = ids.count() // (buckets * MIN_ROWS_PER_FILE)
    return ids.coalesce(num_tasks) if num_tasks else ids.repartition(buckets, _KEY)
