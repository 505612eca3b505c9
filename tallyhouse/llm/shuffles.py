"""Joins, prefix sums and checkpoints that tolerate heavily skewed keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
)

from tallyhouse.llm.columns import make_temp_column_names
from tallyhouse.operators.skew import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ROWS_PER_SALT = 256
_RANGES_PER_PARTITION = 4


def checkpoint_and_release_shuffles(rows: DataFrame) -> DataFrame:
    """Checkpoint to the shared scratch directory and let Spark delete the upstream shuffle files.

    Otherwise those files would fill the executors' disks until the next full garbage collection.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_CLEANUP_SETTING)
    conf.set(_CLEANUP_SETTING, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_CLEANUP_SETTING, previous_value)


def salt_count(rows: DataFrame, size: Column) -> Column:
    """Return the number of salts for a group of `size` rows, at most one per shuffle partition."""
    max_salts = get_shuffle_partitions(rows.sparkSession)
    return least(ceil(size / ROWS_PER_SALT), lit(max_salts)).cast("int")


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Column,
    size: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join to a materialized lookup table with one row per key, salting hot keys by `salt_by`.

    `size` names a lookup column holding each key's row count; if omitted, the rows are counted.
    Only the most frequent keys are broadcast, four per shuffle partition, so any other key has
    under a quarter of an average partition's rows.
    """
    num_salts_col, salt_col = make_temp_column_names(rows, "salts", "salt")
    key_counts = (
        lookup_df.select(key, col(size).alias("count"))
        if size
        else rows.groupBy(key).count()
    )
    hot_keys = broadcast(
        key_counts.filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), key)
        .limit(_RANGES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession))
        .select(key, salt_count(rows, col("count")).alias(num_salts_col))
    )
    num_salts = coalesce(num_salts_col, lit(1))
    salted_df = rows.join(hot_keys, key, "left").withColumn(
        salt_col, pmod(F.hash(salt_by), num_salts)
    )
    all_salts = explode(sequence(lit(0), num_salts - 1))
    replicated_df = lookup_df.join(hot_keys, key, "left").withColumn(
        salt_col, all_salts
    )
    return (
        salted_df.drop(num_salts_col)
        .join(replicated_df.drop(num_salts_col), [key, salt_col], how)
        .drop(salt_col)
    )


class PrefixSums:
    """Running totals of `amount` per `group`, ordered by a uniformly distributed 64-bit `key`.

    The key space is split into equal ranges, four per shuffle partition. Each range of each group
    is sorted and summed independently, then offset by the totals of the preceding ranges. No task
    processes a whole group, and results do not depend on the number of ranges. Nulls form their
    own group.
    """

    def __init__(self, rows: DataFrame, group: Column, key: Column, amount: Column):
        range_bits = (
            _RANGES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession) - 1
        ).bit_length()
        self._range, self._key, self._amount = make_temp_column_names(
            rows, "range", "key", "amount"
        )
        range_key = struct(
            group.alias("group"), shiftright(key, 64 - range_bits).alias("number")
        )
        self._rows = rows.withColumns(
            {self._range: range_key, self._key: key, self._amount: amount}
        )
        self._ranges = checkpoint_and_release_shuffles(
            self._rows.groupBy(col(self._range).alias("range"))
            .agg(F.sum(self._amount).alias("amount"))
            .withColumn("group", col("range.group"))
        )

    def totals(self) -> DataFrame:
        """Return the `total` for each `group`."""
        return self._ranges.groupBy("group").agg(F.sum("amount").alias("total"))

    def attach(self, name: str, groups: DataFrame | None = None) -> DataFrame:
        """Add a struct column `name` with each row's `amount` and exclusive prefix sum `before`.

        If given, `groups` holds one row per `group`; its other columns are added to the struct.
        """
        group_window = Window.partitionBy("group").orderBy("range.number")
        ranges = self._ranges.withColumn(
            "before", F.sum("amount").over(group_window) - col("amount")
        )
        extra_cols = (
            [column for column in groups.columns if column != "group"] if groups else []
        )
        if groups:
            join_condition = col("group").eqNullSafe(col("described"))
            ranges = ranges.join(
                groups.withColumnRenamed("group", "described"), join_condition
            )
        ranges = ranges.select(
            col("range").alias(self._range), struct("before", *extra_cols).alias(name)
        )
        range_window = Window.partitionBy(self._range).orderBy(self._key, self._amount)
        amount = col(self._amount)
        running_total = F.sum(amount).over(
            range_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        prefix_sum_struct = col(name).withField(
            "before", col(name)["before"] + running_total - amount
        )
        return (
            self._rows.join(ranges, self._range)
            .withColumn(name, prefix_sum_struct.withField("amount", amount))
            .drop(self._range, self._key, self._amount)
        )
