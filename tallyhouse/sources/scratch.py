"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# On payment data this is as fast as Spark's default codec, and the files are a third smaller.
COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/tallyhouse-{purpose}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back.

    This truncates the lineage like a checkpoint, but still allows column pruning and gives the
    planner accurate size statistics. The files are deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_folder(spark, "temporary")
    df.write.options(**COMPRESSION).parquet(path)
    Folder(spark, path).remove_on_exit()
    return spark.read.schema(df.schema).parquet(path)
