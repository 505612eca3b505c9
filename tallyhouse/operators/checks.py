"""Data integrity checks that must pass before rows are published."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.operators.joins import union_all


class IntegrityError(Exception):
    """An integrity check failed. The message reports only counts, as rows may contain PII."""


def require_no_violations(violations: Mapping[str, DataFrame]) -> None:
    """Raise `IntegrityError` if any DataFrame of violations has rows. Runs a single query."""
    failures = [
        f"{description}: {count}"
        for description, count in _count_rows_per_table(violations).items()
        if count
    ]
    if failures:
        raise IntegrityError("; ".join(failures))


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that occur more than once, with their counts."""
    return df.groupBy(*keys).count().filter(col("count") > 1)


def require_same_count(tables: Mapping[str, DataFrame]) -> None:
    """Raise `IntegrityError` if the tables have different row counts."""
    counts = _count_rows_per_table(tables)
    if len(set(counts.values())) > 1:
        raise IntegrityError(f"row counts differ: {counts}")


def _count_rows_per_table(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    counts_df = union_all(
        df.agg(lit(description).alias("description"), F.count("*").alias("count"))
        for description, df in tables.items()
    )
    return dict(counts_df.collect())
