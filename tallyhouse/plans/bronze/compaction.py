"""Compact the small files created by frequent appends to a table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    countDistinct,
    lit,
    map_from_arrays,
    pmod,
)

from tallyhouse.functions.dates import utc_day
from tallyhouse.functions.hashing import null_safe_hash
from tallyhouse.operators.checks import IntegrityError
from tallyhouse.sources.tables import Table
from tallyhouse.sources.warehouse import Warehouse

TARGET_FILE_BYTES = 256 * 2**20


def ingest_date() -> Column:
    """Return the row's ingestion date in UTC."""
    return utc_day("_ingested_at").alias("ingest_date")


def compact(
    warehouse: Warehouse, name: str, target_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Rewrite each partition that has more files than its size requires.

    Large partitions are split across multiple files, and therefore tasks. The new files replace the
    old ones atomically, and only if they contain the same rows. Returns the result of `Table.purge`.
    """
    table = warehouse.table(name)
    warehouse.require_caught_up(table)
    if table.partitions and (
        target_counts := _compute_target_file_counts(table, target_bytes)
    ):
        df = table.read(target_counts)
        file_count_map = map_from_arrays(
            lit(list(target_counts)), lit(list(target_counts.values()))
        )
        table.replace(
            target_counts,
            df,
            check=lambda compacted_df: require_same_rows(df, compacted_df),
            file_per=pmod(null_safe_hash(df.columns), file_count_map[table.partition]),
            is_upkeep=True,
        )
    return table.purge()


def require_same_rows(before: DataFrame, after: DataFrame) -> None:
    """Raise `IntegrityError` if the row counts or checksums (sums of row hashes) differ."""
    aggregates = count("*"), F.sum(null_safe_hash(before.columns).cast("decimal(28,0)"))
    before_totals, after_totals = (
        before.agg(*aggregates).union(after.agg(*aggregates)).collect()
    )
    if before_totals != after_totals:
        raise IntegrityError("the rows changed in compaction")


def count_files_per_day(table: Table, name: str) -> DataFrame:
    """Count the data files that contain rows for each ingestion date."""
    file_path = col("_metadata.file_path") if table.partitions else lit("")
    return table.read().groupBy(ingest_date()).agg(countDistinct(file_path).alias(name))


def _compute_target_file_counts(table: Table, target_bytes: int) -> dict[int, int]:
    files = table.read().select(
        table.partition, "_metadata.file_path", "_metadata.file_size"
    )
    return dict(
        files.toDF("partition", "path", "bytes")
        .distinct()
        .groupBy("partition")
        .agg(
            count("*").alias("held"),
            ceil(F.sum("bytes") / target_bytes).alias("wanted"),
        )
        .filter("held > wanted")
        .drop("held")
        .collect()
    )
