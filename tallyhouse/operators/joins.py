"""Union helpers and skew-aware joins."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit

from tallyhouse.operators.skew import find_hot_keys


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row, using a single query."""
    unioned_df = union_all(summaries)
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """An equi-join in which null equals null. The key columns come from the left side."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join `rows` to a lookup table, whose keys must be unique and of matching types.

    `how` is left, inner, left_semi or left_anti. Rows with hot keys avoid the shuffle through a
    broadcast of one lookup row per hot key. Spark chooses the join strategy for all other rows.
    """
    hot_keys = find_hot_keys(rows, keys)
    if not hot_keys:
        return null_safe_join(rows, lookup_df, keys, how)
    hot_lookup_df = broadcast(lookup_df.filter(hot_keys.matches()))
    non_hot_df = null_safe_join(rows.filter(~hot_keys.matches()), lookup_df, keys, how)
    return non_hot_df.unionByName(
        null_safe_join(rows.filter(hot_keys.matches()), hot_lookup_df, keys, how)
    )


def flag_known(
    rows: DataFrame, reference_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true if the row's key exists in `reference_df`. Null keys never match."""
    keys_df = (
        reference_df.select(key).dropna().distinct().withColumn(flag_col, lit(True))
    )
    return lookup(rows, keys_df, [key]).withColumn(flag_col, col(flag_col).isNotNull())
