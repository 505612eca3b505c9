"""Read raw lines from the source files in the landing directory.

A feed's files arrive atomically, directly under `<landing>/raw/<feed>`. The file name becomes
`_source_file` and the arrival time becomes `_ingested_at`, so reprocessing is deterministic.
A file restored from an archive loses its original modification time and may be too large for one
task to write. It is therefore a directory of part files, with the time and name in its path:
`<landing>/raw/<feed>/restored=<delivery>/file=<microseconds>_<name>/`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    length,
    lit,
    replace,
    size,
    split,
    substr,
    substring_index,
    timestamp_micros,
    unix_micros,
    url_decode,
    url_encode,
    when,
)

from tallyhouse.sources.feeds import Feed
from tallyhouse.sources.files import Folder

LINE = "_line"
MAX_BATCH_BYTES = 256 * 2**30


def feed_folder_exists(spark: SparkSession, landing_dir: str, feed: Feed) -> bool:
    """Return whether the feed's landing directory exists."""
    return Folder(spark, landing_dir).exists(feed.folder)


def read_lines(spark: SparkSession, landing_dir: str, feed: Feed) -> DataFrame:
    """Read all of the feed's lines, including blanks, with their source file and arrival time."""
    paths = (
        [f"{landing_dir}/{feed.folder}"]
        if feed_folder_exists(spark, landing_dir, feed)
        else []
    )
    return _with_provenance(spark.read.text(paths, recursiveFileLookup=True), feed)


def stream_lines(
    spark: SparkSession,
    landing_dir: str,
    feed: Feed,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the same rows as `read_lines`, splitting any backlog into size-limited batches."""
    reader = spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
    # By default, Spark silently skips files more than a week older than the newest it has seen.
    reader = reader.option("maxFileAge", "36500d")
    lines = reader.text(f"{landing_dir}/{feed.folder}", recursiveFileLookup=True)
    return _with_provenance(lines, feed)


def find_unexpected_files(
    spark: SparkSession, landing_dir: str, feed: Feed
) -> DataFrame:
    """Return the `path` of each file that is skipped for being in an unexpected subdirectory."""
    paths = (
        [f"{landing_dir}/{feed.folder}"]
        if feed_folder_exists(spark, landing_dir, feed)
        else []
    )
    files = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    relative_path = substring_index("path", f"/{feed.folder}/", -1)
    path = concat(lit(f"{feed.folder}/"), relative_path).alias("path")
    return files.filter(~_belongs_to_feed(relative_path)).select(path)


def restored_name(file_name: Column | str, landed_at: Column | str) -> Column:
    """Build the `file=` partition value for a restored file."""
    return concat_ws("_", unix_micros(landed_at).cast("string"), url_encode(file_name))


def _belongs_to_feed(relative_path: Column) -> Column:
    return ~relative_path.contains("/") | relative_path.startswith("restored=")


def _with_provenance(lines: DataFrame, feed: Feed) -> DataFrame:
    relative_path = substring_index("_metadata.file_path", f"/{feed.folder}/", -1)
    segments = col("steps")
    is_restored = size(segments) > 1
    prefix = substring_index(segments[1], "_", 1)
    landed_at = timestamp_micros(substring_index(prefix, "=", -1).try_cast("bigint"))
    # The name was escaped three times: by `restored_name`, as a partition value, and as a URI.
    original_name = url_decode(
        url_decode(url_decode(substr(segments[1], length(prefix) + 2)))
    )
    file_name = url_decode(replace(segments[0], lit("+"), lit("%2B")))
    return (
        lines.withColumn("steps", split(relative_path, "/"))
        .filter(_belongs_to_feed(relative_path))
        .select(
            col("value").alias(LINE),
            when(is_restored, original_name).otherwise(file_name).alias("_source_file"),
            when(is_restored, landed_at)
            .otherwise(col("_metadata.file_modification_time"))
            .alias("_ingested_at"),
        )
    )
