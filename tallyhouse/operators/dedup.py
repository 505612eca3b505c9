"""Deduplicate rows by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to `order_by`. Null keys are treated as equal.

    Spark optimises this pattern by keeping only each task's top row per key before the shuffle, so
    even a heavily duplicated key shuffles at most one row per task. For deterministic results,
    `order_by` must cover every column in which duplicates can differ.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
