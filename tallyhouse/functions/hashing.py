"""Hash wide values so that comparisons shuffle only eight bytes per row."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, xxhash64


def null_safe_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash that, unlike plain `xxhash64`, distinguishes which columns are null."""
    return xxhash64(lit(seed), *columns, *map(isnull, columns))
