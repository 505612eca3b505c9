"""Replay archived data through the incremental jobs in its original arrival order.

Spark writes all deliveries to a staging directory. Each is then published with a directory rename,
so readers never see partially written data.
"""

from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial
from itertools import product
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, timestamp_micros, unix_micros

from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.skew import get_shuffle_partitions
from tallyhouse.session import run_together
from tallyhouse.sources.feeds import Feed, read_landing_lines
from tallyhouse.sources.files import Folder
from tallyhouse.sources.landing import restored_name
from tallyhouse.sources.scratch import COMPRESSION, materialize, new_folder

DELIVERIES = 3
LINES_PER_PART = 50_000


def compute_delivery_cutoffs(
    timestamps: DataFrame, num_deliveries: int = DELIVERIES
) -> list[Column]:
    """Return cutoffs that split the range of a single timestamp column into equal intervals."""
    micros = unix_micros(timestamps.columns[0])
    start, end = (
        bound or 0 for bound in timestamps.agg(F.min(micros), F.max(micros)).first()
    )
    return [
        timestamp_micros(lit(start + (end - start) * i // num_deliveries))
        for i in range(1, num_deliveries)
    ]


class LandingReplay:
    """Restores archived lines as gzipped JSON Lines files in a new landing directory.

    Files are assigned to deliveries by their earliest `landed_at`. Each cutoff in `cuts` is the
    inclusive start of a new delivery. Iterating publishes one delivery at a time.
    """

    def __init__(self, lines: DataFrame, cuts: Sequence[Column | datetime] = ()):
        spark = lines.sparkSession
        root = new_folder(spark, "replay")
        self.landing_dir = f"{root}/landing"
        self._staging = Folder(spark, f"{root}/staging")
        self._pending = list(range(len(cuts) + 1))
        file_keys = ["folder", "file_name"]
        # Materialize so the planner knows how small this side is before shuffling lines to join it.
        arrivals = materialize(
            lines.groupBy(file_keys).agg(F.min("landed_at").alias("landed_at"))
        )
        delivery = sum(
            ((col("landed_at") >= cutoff).cast("int") for cutoff in cuts), lit(0)
        )
        part_index = floor(col("line_no") / LINES_PER_PART)
        (
            lookup(lines.drop("landed_at"), arrivals, file_keys)
            .repartition(get_shuffle_partitions(spark), *file_keys, part_index)
            .select(
                delivery.alias("delivery"),
                "folder",
                restored_name("file_name", "landed_at").alias("file"),
                "line_no",
                "line_text",
            )
            .sortWithinPartitions("delivery", "folder", "file", "line_no")
            .drop("line_no")
            .write.partitionBy("delivery", "folder", "file")
            .text(self._staging.path, compression="gzip")
        )
        self._staging.remove_on_exit()

    def deliver(self) -> str:
        """Add the next delivery's files to the landing directory and return its path."""
        delivery = self._pending.pop(0)
        for staged_path in self._staging.glob(f"delivery={delivery}/folder=*"):
            folder = unquote(staged_path.split("/folder=")[1])
            if ".." in folder.split("/"):
                raise ValueError(f"{folder!r} lies outside the landing folder")
            self._staging.move(
                staged_path, f"{self.landing_dir}/{folder}/restored={delivery}"
            )
        return self.landing_dir

    def __iter__(self) -> Iterator[str]:
        while self._pending:
            yield self.deliver()


def restore_landing(spark: SparkSession, data_dir: str, *feeds: Feed) -> str:
    """Return a new landing directory containing the archived files of `feeds` (default: all)."""
    return LandingReplay(read_landing_lines(spark, data_dir, *feeds)).deliver()


def replay_rows(
    *feeds: DataFrame, deliveries: int = DELIVERIES
) -> Iterator[list[DataFrame]]:
    """Replay Bronze rows in `_ingested_at` intervals, using the same cutoffs for all feeds.

    After each delivery, yields one file stream per feed over all data delivered so far.
    """
    spark = feeds[0].sparkSession
    cutoffs = compute_delivery_cutoffs(
        union_all(df.select("_ingested_at") for df in feeds), deliveries
    )
    reached_cutoff = [
        lit(True),
        *(col("_ingested_at") >= cutoff for cutoff in cutoffs),
        lit(False),
    ]
    root = Folder(spark, new_folder(spark, "replay"))

    def stage_delivery(feed_index: int, delivery: int) -> None:
        df = feeds[feed_index].filter(
            reached_cutoff[delivery] & ~reached_cutoff[delivery + 1]
        )
        df.write.options(**COMPRESSION).parquet(
            f"{root.path}/staging/{feed_index}/{delivery}"
        )

    pairs = product(range(len(feeds)), range(deliveries))
    run_together(spark, *(partial(stage_delivery, *pair) for pair in pairs))
    root.remove_on_exit()
    for delivery in range(deliveries):
        for feed_index in range(len(feeds)):
            root.move(
                f"staging/{feed_index}/{delivery}",
                f"{root.path}/inbox/{feed_index}/{delivery}",
            )
        yield [
            spark.readStream.schema(df.schema).parquet(
                f"{root.path}/inbox/{feed_index}/*"
            )
            for feed_index, df in enumerate(feeds)
        ]
