"""Skew-aware running aggregates over ordered groups.

A window function processes each group in one task, which fails when a group holds a large share of
the table. This module range-partitions hot groups into slices, runs the window on each slice, and
merges in the carry-over from preceding slices. Without hot groups, it uses a single plain window.

    customers = OrderedGroups.plan(payments, ["customer_id"], ["event_ts", "transaction_id"])
    customers.before(
        payments, spent=running_sum(F.col("amount")), last_seen=running_max(F.col("event_ts"))
    )
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tallyhouse.operators.joins import null_safe_join, union_all
from tallyhouse.operators.skew import find_hot_keys
from tallyhouse.operators.slices import SliceBoundaries
from tallyhouse.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
_LANE_COLUMN = "_lane"
_IS_COPY_COLUMN = "_is_copy"
_FORWARD, _BACKWARD = 1, -1


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` whose partial results can be merged. Nulls are ignored."""

    value: Column
    aggregate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]
    within: int | None = None


def running_max(value: Column) -> RunningAggregate:
    """Build a running maximum. For a struct led by the sort key, this gives the previous row."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Build a running minimum. For a struct led by the sort key, this gives the next row."""
    return RunningAggregate(value, F.min, least)


def running_sum(value: Column, within: int | None = None) -> RunningAggregate:
    """Build a running sum that defaults to 0. With `Timelines`, `within` limits the lookback."""
    return RunningAggregate(
        value,
        F.sum,
        lambda left, right: _zero_if_null(left) + _zero_if_null(right),
        within,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """A window plan: partition keys, sort order and slice boundaries for hot groups.

    Rows that tie on `order` may or may not be in each other's frames. Results do not depend on the
    slice boundaries, so a plan can be reused for tables with the same key and order columns.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: SliceBoundaries | None = None

    @classmethod
    def plan(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Self:
        """Build a plan by detecting hot groups in `rows`, which should be cheap to scan."""
        hot_keys = find_hot_keys(rows, keys)
        return cls(
            tuple(keys),
            tuple(order_by),
            hot_keys and SliceBoundaries.choose(rows, hot_keys, order_by),
        )

    def subdivided(self, rows: DataFrame, *extra_keys: str) -> Self:
        """Return a plan with extra keys. Subgroups can only be hot if their parent group is."""
        keys = (*self.keys, *extra_keys)
        return (
            self.plan(rows, keys, self.order)
            if self.cuts
            else type(self)(keys, self.order)
        )

    def colocate(self, rows: DataFrame) -> DataFrame:
        """Repartition by group if none is hot, so later steps on finer keys reuse the shuffle."""
        return rows if self.cuts else rows.repartition(*self.keys)

    def settle(self, rows: DataFrame) -> DataFrame:
        """Materialize expensive input if there are hot groups, since each scan reads them twice."""
        return materialize(rows) if self.cuts else rows

    def before(
        self,
        rows: DataFrame,
        base_df: DataFrame | None = None,
        /,
        **columns: RunningAggregate,
    ) -> DataFrame:
        """Add columns that aggregate the preceding rows in each row's group.

        Hot groups are read a second time to compute carry-over. If `rows` is expensive, pass
        `base_df` for that read: the same rows, with only the columns the aggregation needs.
        """
        return self._scan(rows, base_df or rows, columns, _FORWARD)

    def after(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add columns that aggregate all following rows in each row's group."""
        if any(agg.within is not None for agg in columns.values()):
            raise ValueError(
                "`within` only looks back; order by the negated time to look ahead"
            )
        return self._scan(rows, rows, columns, _BACKWARD)

    def _scan(
        self,
        rows: DataFrame,
        base_df: DataFrame,
        columns: Mapping[str, RunningAggregate],
        direction: int,
    ) -> DataFrame:
        order_by = [
            asc(name) if direction == _FORWARD else desc(name) for name in self.order
        ]

        def build_result_columns(
            partition_cols: Sequence[str], get_carryover: Callable[[str], Column]
        ) -> list[Column]:
            window = Window.partitionBy(*partition_cols).orderBy(*order_by)
            return [
                agg.merge(self._local(name, agg, window), get_carryover(name)).alias(
                    name
                )
                for name, agg in columns.items()
            ]

        values = {name: agg.value for name, agg in columns.items()}
        if not self.cuts:
            result_cols = build_result_columns(self.keys, lambda _: lit(None))
            return rows.withColumns(values).select(*rows.columns, *result_cols)

        sliced_df, sliced_base_df = (
            self.cuts.with_slice(
                df.withColumns(values), map(col, self.order), _SLICE_COLUMN
            )
            for df in (rows, base_df)
        )
        has_value = " OR ".join(f"{name} IS NOT NULL" for name in columns)
        hot_values_df = sliced_base_df.filter(self.cuts.hot.matches()).filter(has_value)
        contributions_df, replica_dfs = self._hand_on(hot_values_df, columns)
        # Rows on a slice boundary all tie, so any number of them can stay split by input partition.
        salt = when(col(_SLICE_COLUMN) % 2 == 1, spark_partition_id())
        window_input_df = union_all(
            [
                sliced_df.withColumns(
                    {_LANE_COLUMN: salt, _IS_COPY_COLUMN: lit(False)}
                ),
                *replica_dfs,
            ]
        )
        slice_keys = [*self.keys, _SLICE_COLUMN]
        carryover_df = broadcast(self._carried(contributions_df, columns, direction))
        return (
            null_safe_join(window_input_df, carryover_df, slice_keys, "left")
            .select(
                *rows.columns,
                _IS_COPY_COLUMN,
                *build_result_columns(
                    [*slice_keys, _LANE_COLUMN], col("_carried").getField
                ),
            )
            .filter(~col(_IS_COPY_COLUMN))
            .drop(_IS_COPY_COLUMN)
        )

    def _carried(
        self, rows: DataFrame, columns: Mapping[str, RunningAggregate], direction: int
    ) -> DataFrame:
        """Compute the carry-over from preceding slices. The result is small: one row per slice."""
        window = Window.partitionBy(*self.keys).orderBy(col(_SLICE_COLUMN) * direction)
        cumulative_cols = (
            agg.aggregate(name).over(window).alias(name)
            for name, agg in columns.items()
        )
        final_slice = (
            self.cuts.last_slice() if direction == _FORWARD else self.cuts.first_slice()
        )
        fill_until = coalesce(lead(_SLICE_COLUMN).over(window), final_slice)
        return (
            rows.groupBy(*self.keys, _SLICE_COLUMN)
            .agg(*(agg.aggregate(name).alias(name) for name, agg in columns.items()))
            .select(
                *self.keys,
                _SLICE_COLUMN,
                fill_until.alias("_until"),
                struct(*cumulative_cols).alias("_carried"),
            )
            .filter(col("_until") != col(_SLICE_COLUMN))
            .withColumn(
                _SLICE_COLUMN,
                explode(sequence(col(_SLICE_COLUMN) + direction, "_until")),
            )
            .drop("_until")
        )

    def _local(self, name: str, agg: RunningAggregate, window: WindowSpec) -> Column:
        if agg.within is not None:
            raise ValueError("`within` needs Timelines")
        return agg.aggregate(name).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def _hand_on(
        self, rows: DataFrame, columns: Mapping[str, RunningAggregate]
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Return each slice's contributions to later slices, and rows to replicate into them."""
        return rows, []


class Timelines(OrderedGroups):
    """Groups ordered by one non-null integer timestamp. Frames exclude rows at the same time."""

    def before(
        self,
        rows: DataFrame,
        base_df: DataFrame | None = None,
        /,
        **columns: RunningAggregate,
    ) -> DataFrame:
        """Add columns that aggregate strictly earlier rows, with an optional `within` lookback."""
        lookbacks = {agg.within for agg in columns.values()} - {None}
        # Values from a burst also expire in a burst, so that range must be sliced just as finely.
        boundaries = self.cuts and self.cuts.echoed(
            lookback + 1 for lookback in lookbacks
        )
        return replace(self, cuts=boundaries)._scan(
            rows, base_df or rows, columns, _FORWARD
        )

    def _local(self, name: str, agg: RunningAggregate, window: WindowSpec) -> Column:
        def aggregate_older_than(age: int) -> Column:
            frame = window.rangeBetween(Window.unboundedPreceding, -age - 1)
            return agg.aggregate(name).over(frame)

        if agg.within is None:
            return aggregate_older_than(0)
        # Spark recomputes a sliding frame for every row; subtracting two cumulative sums is linear.
        return _zero_if_null(aggregate_older_than(0)) - _zero_if_null(
            aggregate_older_than(agg.within)
        )

    def _hand_on(
        self, rows: DataFrame, columns: Mapping[str, RunningAggregate]
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Carry values that expire in a later slice up to that slice, and replicate them there."""
        lookbacks = {
            name: agg.within for name, agg in columns.items() if agg.within is not None
        }
        if not lookbacks:
            return rows, []
        (time_col,), lookback = self.order, col("_reach")
        values = (
            when(lookback == lookbacks[name], col(name)).alias(name)
            for name in lookbacks
        )
        exploded_df = rows.withColumn(
            "_reach", explode(lit(sorted(set(lookbacks.values()))))
        )
        expiring_df = self.cuts.with_slice(
            exploded_df, [col(time_col) + lookback + 1], "_expiry"
        )
        expiring_df = materialize(
            expiring_df.select(*self.keys, time_col, _SLICE_COLUMN, "_expiry", *values)
        )
        cross_slice_df = expiring_df.filter(col("_expiry") > col(_SLICE_COLUMN))
        # A value that expires exactly on a slice boundary is outside the frame of every row there.
        replicas_df = cross_slice_df.filter("_expiry % 2 = 0")
        replicas_df = replicas_df.withColumns(
            {_SLICE_COLUMN: col("_expiry"), _IS_COPY_COLUMN: lit(True)}
        )
        retractions_df = cross_slice_df.withColumns(
            {
                _SLICE_COLUMN: col("_expiry") - 1,
                **{name: -col(name) for name in lookbacks},
            }
        )
        return union_all([rows.drop(*lookbacks), cross_slice_df, retractions_df]), [
            replicas_df
        ]


def _zero_if_null(value: Column) -> Column:
    return coalesce(value, lit(0))
