"""Range-partition the rows of hot keys into slices that are each small enough for one task."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    from_json,
    get,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DataType

from tallyhouse.operators.skew import HotKeys, fingerprint

_SLICES_PER_TASK = 2
_SAMPLED_ROWS_PER_SLICE = 8
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries for hot keys. Each is a key fingerprint followed by the ordering values.

    At most about eight are chosen per shuffle partition, regardless of data size.
    """

    hot: HotKeys
    positions: Sequence[dict]
    positions_type: DataType

    @classmethod
    def choose(cls, df: DataFrame, hot_keys: HotKeys, order_by: Sequence[str]) -> Self:
        """Choose evenly spaced boundaries from a sorted sample, as a range partitioner does."""
        step = _SAMPLED_ROWS_PER_SLICE
        sample_fraction = min(1.0, step * _SLICES_PER_TASK / hot_keys.fair_share)
        sorted_sample = sort_array(
            collect_list(_sort_key(hot_keys.keys, map(col, order_by)))
        )
        boundaries = F.filter(sorted_sample, lambda _, index: index % step == step // 2)
        boundaries_df = (
            df.filter(hot_keys.matches())
            .sample(sample_fraction, seed=0)
            .agg(boundaries.alias("points"))
        )
        (boundaries_json,) = boundaries_df.select(
            to_json("points", _MICROSECOND_TIMESTAMP_OPTIONS)
        ).first()
        return cls(
            hot_keys, json.loads(boundaries_json), boundaries_df.schema[0].dataType
        )

    def echoed(self, offsets: Iterable[int]) -> Self:
        """Add copies of the boundaries shifted by each offset. Requires one integer sort column."""
        shifted = [
            {**p, "part1": p["part1"] + offset}
            for offset in offsets
            for p in self.positions
        ]
        return replace(self, positions=[*self.positions, *shifted])

    @cached_property
    def points(self) -> Column:
        """The boundaries as a sorted constant array."""
        boundaries_json = lit(json.dumps(self.positions))
        return sort_array(
            from_json(
                boundaries_json, self.positions_type, _MICROSECOND_TIMESTAMP_OPTIONS
            )
        )

    def with_slice(
        self, df: DataFrame, order_by: Iterable[Column], name: str
    ) -> DataFrame:
        """Add a slice ID by binary search: even between boundaries, odd on one, null if not hot."""
        position = col("_position")
        steps = lit(
            [2**bit for bit in reversed(range(len(self.positions).bit_length() or 1))]
        )

        def advance(index: Column, step: Column) -> Column:
            next_index = index + step
            return when(
                get(self.points, next_index - 1) <= position, next_index
            ).otherwise(index)

        def to_slice_id(index: Column) -> Column:
            return 2 * index - get(self.points, index - 1).eqNullSafe(position).cast(
                "int"
            )

        sort_key = when(self.hot.matches(), _sort_key(self.hot.keys, order_by))
        slice_id = when(
            position.isNotNull(), aggregate(steps, lit(0), advance, to_slice_id)
        )
        return (
            df.withColumn("_position", sort_key)
            .withColumn(name, slice_id)
            .drop("_position")
        )

    def first_slice(self) -> Column:
        """Return the lowest possible slice ID for the row's key."""
        key_hash = fingerprint(self.hot.keys)
        return 2 * size(
            F.filter(self.points, lambda boundary: boundary["part0"] < key_hash)
        )

    def last_slice(self) -> Column:
        """Return the highest possible slice ID for the row's key."""
        key_hash = fingerprint(self.hot.keys)
        return 2 * size(
            F.filter(self.points, lambda boundary: boundary["part0"] <= key_hash)
        )


def _sort_key(keys: Sequence[str], order_by: Iterable[Column]) -> Column:
    parts = [fingerprint(keys), *order_by]
    return struct(*(part.alias(f"part{index}") for index, part in enumerate(parts)))
