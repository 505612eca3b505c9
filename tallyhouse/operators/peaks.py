"""Find the rows that fall in high-volume time windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    unix_micros,
    when,
)

from tallyhouse.functions.dates import count_full_periods
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.sieve import KeyPrefilter
from tallyhouse.sources.scratch import materialize


def find_peak_candidates(
    rows: DataFrame, keys: Sequence[str], time: str, period: int, min_count: int
) -> DataFrame:
    """Materialize a superset of the rows in any `period` with at least `min_count` rows of one key.

    Time is bucketed into blocks of length `period`. A window overlaps at most two adjacent blocks,
    one of which contains at least half its rows. Only those blocks and their neighbours are kept.
    """
    rows = rows.withColumn("_block", count_full_periods(unix_micros(time), period))
    adjacent_blocks = explode(sequence(col("_block") - 1, col("_block") + 1))
    candidate_blocks = materialize(
        rows.groupBy(*keys, "_block")
        .count()
        .filter(2 * col("count") >= min_count)
        .select(*keys, adjacent_blocks.alias("_block"))
        .distinct()
    )
    candidates = lookup(
        KeyPrefilter.of(candidate_blocks).caught(rows),
        candidate_blocks,
        [*keys, "_block"],
        "left_semi",
    )
    return materialize(candidates.drop("_block"))


def with_peak_count(
    rows: DataFrame, keys: Sequence[str], time: str, period: Column | int, name: str
) -> DataFrame:
    """Add the key's maximum row count over all sliding windows that contain the row.

    `period` is the window length in microseconds and may depend on the keys. Both bounds are
    inclusive. The peak window starts at some row's timestamp and ends in the next block, so each
    pair of adjacent blocks is processed independently, using counts per timestamp. Even for a hot
    key, a task holds only two periods of its timestamps.
    """
    period = lit(period)
    micros = unix_micros(time)
    block_pairs = (
        rows.groupBy(*keys, time)
        .count()
        .withColumn("_half", explode(lit([0, 1])))
        .withColumn("_pair", count_full_periods(micros, period) - col("_half"))
        .withColumn("_offset", pmod(micros, period))
    )
    pair_window = Window.partitionBy(*keys, "_pair")
    asc_window = pair_window.orderBy("_offset")
    desc_window = pair_window.orderBy(desc("_offset"))
    is_first_block = col("_half") == 0
    first_count = when(is_first_block, col("count")).otherwise(0)
    second_count = col("count") - first_count
    # A window that starts at an offset in the first block ends at the same offset in the second.
    window_count = (
        F.sum(first_count).over(pair_window)
        + first_count
        + F.sum(second_count - first_count).over(asc_window)
    )
    # It therefore covers the later offsets of the first block and the earlier ones of the second.
    max_count = F.max(when(is_first_block, col("_starting_here")))
    peak_count = when(is_first_block, max_count.over(asc_window)).otherwise(
        max_count.over(desc_window)
    )
    peaks = (
        block_pairs.withColumn("_starting_here", window_count)
        .withColumn(name, peak_count)
        .groupBy(*keys, time)
        .agg(F.max(name).alias(name))
    )
    return lookup(rows, peaks, [*keys, time])
