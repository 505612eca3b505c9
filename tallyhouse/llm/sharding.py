"""Assign records to weighted shards by rendezvous hashing.

Each shard is scored by hashing the record's key with the shard id, and the lowest score wins.
Scores do not depend on other shards, so adding a shard only moves records into it, and removing one
only moves its own records. Exponentially distributed scores make a shard's probability of winning
proportional to its weight.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    floor,
    lit,
    log,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.columns import content_hash, make_temp_column_names
from tallyhouse.llm.shuffles import PrefixSums


def uniform_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to `num_shards` - 1."""
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: Column, weights: Mapping[int, float]) -> Column:
    """Return a key's shard, given each shard's weight. Keys of any type are hashed as strings."""
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be at least one shard, and all weights must be positive"
        )

    def score_shard(shard: Column, weight: Column) -> Column:
        hash_bits = shiftrightunsigned(xxhash64(key.cast("string"), shard), 12)
        score = -log((hash_bits + 0.5) / 2.0**52) / weight
        return struct(score.alias("time"), shard.alias("shard"))

    scores = zip_with(
        lit(list(weights)), lit(list(map(float, weights.values()))), score_shard
    )
    return array_min(scores)["shard"]


def assign_shards(
    df: DataFrame, weights: Mapping[int, float], key: str = "doc_id"
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index in reproducible random order.

    Rows with the same key share a shard, as do rows with a null key. Every row gets its own slot in
    its shard, including duplicate rows. The text does not affect shard assignment.
    """
    shard = shard_for_key(col(key), weights)
    (prefix_sum_col,) = make_temp_column_names(df, "place")
    indexed_df = PrefixSums(df, shard, content_hash(df), lit(1)).attach(prefix_sum_col)
    return indexed_df.withColumns(
        {"shard": shard, "slot": col(prefix_sum_col)["before"]}
    ).drop(prefix_sum_col)


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write a new Parquet dataset partitioned by shard, spreading slot ranges across tasks."""
    (
        sharded_df.repartition("shard", floor(col("slot") / rows_per_file))
        .sortWithinPartitions("shard", "slot")
        .write.option("maxRecordsPerFile", rows_per_file)
        .partitionBy("shard")
        .parquet(path)
    )
