"""Detect data skew by finding hot keys, which have too many rows for one task.

Hot keys only determine how work is distributed across tasks. They are estimated from a sample; an
inaccurate estimate can hurt performance but never changes results.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit, xxhash64

HOT_KEY_ROWS_SETTING = "spark.tallyhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 40_000

_SAMPLED_ROWS_PER_HOT_KEY = 100
_HOT_KEY_PARTITION_DIVISOR = 4


@dataclass(frozen=True)
class HotKeys:
    """The fingerprints of a table's hot keys and the target number of rows per task."""

    keys: tuple[str, ...]
    fingerprints: tuple[int, ...]
    fair_share: int

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return fingerprint(self.keys).isin(*self.fingerprints)


def fingerprint(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns, which may be of any type or null."""
    return xxhash64(lit(0), *keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at or below which a key is never split."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys with over a quarter of an average shuffle partition's rows, or None.

    This caps the number of hot keys at four times the partition count, regardless of data size.
    Keys with fewer rows than `spark.tallyhouse.hotKeyRows` are never considered hot.
    """
    spark = df.sparkSession
    min_rows = get_hot_key_threshold(spark)
    sample_fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    max_hot_keys = _HOT_KEY_PARTITION_DIVISOR * get_shuffle_partitions(spark)
    top_key_sizes = dict(
        df.sample(sample_fraction, seed=0)
        .select(fingerprint(keys).alias("key"))
        .rollup("key")
        .agg((count("*") / sample_fraction).alias("size"))
        .filter(col("size") > min_rows)
        .orderBy(desc("size"))
        .take(max_hot_keys + 1)
    )
    rows_per_task = max(min_rows, int(top_key_sizes.pop(None, 0) / max_hot_keys))
    hot_fingerprints = tuple(
        key for key, size in top_key_sizes.items() if size > rows_per_task
    )
    return (
        HotKeys(tuple(keys), hot_fingerprints, rows_per_task)
        if hot_fingerprints
        else None
    )
