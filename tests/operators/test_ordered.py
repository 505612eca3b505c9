import random

import pytest
from pyspark.sql.functions import ceil, col, expr

from tallyhouse.operators.ordered import (
    OrderedGroups,
    Timelines,
    running_max,
    running_min,
    running_sum,
)
from tallyhouse.operators.quantiles import (
    count_values,
    compute_medians,
    values_at_ranks,
)
from tests.rows import create_df, values

SCHEMA = "id int, key string, time long, value long"


def skewed_rows(seed: int, count: int = 300, null_share: float = 0.2) -> list[tuple]:
    """Generate rows skewed toward two hot keys (one of them null), with many ties on time."""
    rng = random.Random(seed)
    return [
        (
            row_id,
            rng.choice(["hot", "hot", None, f"k{rng.randrange(30)}"]),
            rng.choice([50, rng.randrange(-20, 200), rng.randrange(-20, 200)]),
            None if rng.random() < null_share else rng.randrange(-9, 10),
        )
        for row_id in range(count)
    ]


@pytest.mark.parametrize("null_share", [0.2, 0.97])
def test_preceding_and_following_aggregates_match_brute_force(either_spark, null_share):
    rows = skewed_rows(1, null_share=null_share)
    df = create_df(either_spark, SCHEMA, rows)
    value_col = col("value")
    groups = OrderedGroups.plan(df, ["key"], ["time", "id"])
    result_df = groups.before(
        df, sum=running_sum(value_col), max=running_max(value_col)
    )
    result_df = groups.after(result_df, min=running_min(value_col))

    def compute_expected(row_id, key, time, _):
        group_values = [
            ((t, n), v) for n, k, t, v in rows if k == key and v is not None
        ]
        preceding = [v for sort_key, v in group_values if sort_key < (time, row_id)]
        following = [v for sort_key, v in group_values if sort_key > (time, row_id)]
        return (
            row_id,
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        )

    assert values(result_df, "id", "sum", "max", "min") == [
        compute_expected(*row) for row in rows
    ]


def test_trailing_sums_match_brute_force(either_spark):
    rows = skewed_rows(2)
    df = create_df(either_spark, SCHEMA, rows)
    value_col = col("value")
    lookbacks = {"short": 1, "medium": 15, "long": 120, "all": None}
    sums = {
        name: running_sum(value_col, lookback) for name, lookback in lookbacks.items()
    }
    result_df = Timelines.plan(df, ["key"], ["time"]).before(df, **sums)

    def compute_expected(row_id, key, time, _):
        preceding = [(time - t, v or 0) for _, k, t, v in rows if k == key and t < time]
        limits = [lookback or 1000 for lookback in lookbacks.values()]
        return row_id, *(
            sum(v for age, v in preceding if age <= limit) for limit in limits
        )

    assert values(result_df, "id", *lookbacks) == [
        compute_expected(*row) for row in rows
    ]


def test_splits_only_hot_groups_into_small_slices(spark, spark_at_scale):
    rows = [(n, "hot" if n % 3 == 0 else f"k{n}", n, 1) for n in range(3000)]
    assert (
        OrderedGroups.plan(create_df(spark, SCHEMA, rows), ["key"], ["time"]).cuts
        is None
    )

    df = create_df(spark_at_scale, SCHEMA, rows)
    boundaries = OrderedGroups.plan(df, ["key"], ["time"]).cuts
    slice_sizes = dict(
        values(
            boundaries.with_slice(df, [col("time")], "slice").groupBy("slice").count()
        )
    )
    assert slice_sizes.pop(None) == 2000
    assert max(slice_sizes.values()) < 3000 / 8 / 2


def test_bounded_lookback_raises_where_unsupported(spark):
    df = create_df(spark, SCHEMA, [])
    trailing_sum = running_sum(col("value"), within=5)
    with pytest.raises(ValueError, match="Timelines"):
        OrderedGroups(("key",), ("time",)).before(df, recent=trailing_sum)
    with pytest.raises(ValueError, match="looks back"):
        Timelines(("key",), ("time",)).after(df, recent=trailing_sum)


def test_ranks_and_medians_are_exact(either_spark):
    rows = skewed_rows(3)
    counts_df = count_values(
        create_df(either_spark, SCHEMA, rows), ["key"], expr("time + value")
    )
    values_by_key = {}
    for _, key, time, value in rows:
        if value is not None:
            values_by_key[key] = sorted([*values_by_key.get(key, []), time + value])

    ranked_df = values_at_ranks(
        counts_df, ["key"], third=lambda n: ceil(n / 3), top=lambda n: n
    )
    assert {key: stats for key, *stats in values(ranked_df)} == {
        key: [len(group), group[(len(group) - 1) // 3], group[-1]]
        for key, group in values_by_key.items()
    }
    assert dict(values(compute_medians(counts_df, ["key"], "median"))) == {
        key: (group[(len(group) - 1) // 2] + group[len(group) // 2]) / 2
        for key, group in values_by_key.items()
    }


def test_medians_handle_multiple_count_rows_per_value(either_spark):
    rows = [("few", value, 1) for value in (1, 1, 5, 9)]
    rows += [("many", value, 2) for value in [1] * 30 + [5] * 29]
    counts_df = create_df(either_spark, "key string, value long, count long", rows)
    assert values(compute_medians(counts_df, ["key"], "median")) == [
        ("few", 3),
        ("many", 1),
    ]
