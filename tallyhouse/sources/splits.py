"""Limit the input split size so that tasks can sort their rows in memory.

Spark sorts each task's rows before a partitioned write. Without a shuffle, a task holds an entire
input split, which decodes to ten times its size on disk. At the default split size, the sort
spills more data than the task writes.
"""

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
SMALL_SPLIT_BYTES = 16 * 2**20

_lock = Lock()
_ref_counts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, str | None] = {}


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's split size at `SMALL_SPLIT_BYTES`, keeping any lower value.

    Safe to use from concurrent threads. The last one to exit restores the original setting.
    """
    with _lock:
        if not _ref_counts[spark]:
            _original_settings[spark] = spark.conf.get(SPLIT_SETTING, None)
            split_bytes = min(
                _parse_bytes(spark.conf.get(SPLIT_SETTING)), SMALL_SPLIT_BYTES
            )
            spark.conf.set(SPLIT_SETTING, split_bytes)
        _ref_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _ref_counts[spark] -= 1
            if not _ref_counts[spark]:
                del _ref_counts[spark]
                if (original_value := _original_settings.pop(spark)) is None:
                    spark.conf.unset(SPLIT_SETTING)
                else:
                    spark.conf.set(SPLIT_SETTING, original_value)


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)
