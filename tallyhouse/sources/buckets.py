"""Read and write bucketed Parquet, so that joins on the bucket key avoid a shuffle.

Spark reads bucketing metadata only from its catalog. Each directory is registered as an external
table for the duration of a call, so no persistent metastore is required.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.operators.skew import get_shuffle_partitions

KEY_BUCKETS_SETTING = "spark.tallyhouse.keyBuckets"


def bucket_count(spark: SparkSession) -> int:
    """Return the configured bucket count, or the shuffle partition count capped at two per core."""
    default = min(
        get_shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism
    )
    return int(spark.conf.get(KEY_BUCKETS_SETTING, str(default)))


def write_buckets(df: DataFrame, path: str, key: str, num_buckets: int) -> None:
    """Append rows to `path`. Input already partitioned by `key` produces one file per bucket."""
    with _temporary_bucketed_table(
        df.sparkSession, path, df.schema, key, num_buckets
    ) as table_name:
        df.write.insertInto(table_name)


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read data written by `write_buckets`. The key and bucket count must match the write."""
    with _temporary_bucketed_table(spark, path, schema, key, num_buckets) as table_name:
        return spark.table(table_name)


@contextmanager
def _temporary_bucketed_table(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> Iterator[str]:
    table_name = f"tallyhouse_buckets_{uuid4().hex}"
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
        f"CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS "
        f"OPTIONS (path '{location}', compression 'zstd')"
    )
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE {table_name}")
