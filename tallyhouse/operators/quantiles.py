"""Compute exact quantiles per group without collecting a group's values in a single task.

Spark's exact `percentile` merges all distinct values of a group into one buffer. This module counts
the values first, then finds the requested ranks from the cumulative counts.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from tallyhouse.operators.ordered import OrderedGroups, running_sum
from tallyhouse.sources.scratch import materialize


def count_values(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Materialize the `count` of each distinct non-null `value` per group."""
    return materialize(df.groupBy(*keys, value.alias("value")).count()).dropna(
        subset="value"
    )


def values_at_ranks(
    counts: DataFrame, keys: Sequence[str], **ranks: Callable[[Column], Column]
) -> DataFrame:
    """Return each group's size `n` and its value at each named rank, given `count_values` output.

    Ranks are 1-based, ascending, and given as functions of the group size. The same value may
    appear in multiple input rows.
    """
    groups = OrderedGroups.plan(counts, keys, ["value"])
    merged_counts = (
        groups.colocate(counts)
        .groupBy(*keys, "value")
        .agg(F.sum("count").alias("count"))
    )
    ranked = groups.before(
        groups.settle(merged_counts), _below=running_sum(col("count"))
    )
    ranked = groups.after(ranked, _above=running_sum(col("count")))
    last_rank = col("_below") + col("count")
    group_size = last_rank + col("_above")
    return ranked.groupBy(*keys).agg(
        F.sum("count").alias("n"),
        *(
            F.min(when(last_rank >= rank_fn(group_size), col("value"))).alias(name)
            for name, rank_fn in ranks.items()
        ),
    )


def compute_medians(counts: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Compute the median per group of `count_values`, averaging the middle pair for even sizes."""
    middle_values = values_at_ranks(
        counts, keys, low=lambda n: ceil(n / 2), high=lambda n: floor(n / 2) + 1
    )
    return middle_values.select(*keys, ((col("low") + col("high")) / 2).alias(name))
