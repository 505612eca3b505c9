"""Prefilter rows by key with a Bloom filter, so that only candidate matches need a shuffle.

    duplicates = KeyPrefilter.of_repeats(payments, ["transaction_id"])
    duplicates.passed(payments).union(deduplicate(duplicates.caught(payments)))

Keys are hashed into a fixed-size bitmap, which is broadcast. There are no false negatives, but
false positives become more likely as the bitmap fills, so an exact check must follow.
"""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    bool_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    lit,
    shiftright,
)

from tallyhouse.functions.hashing import null_safe_hash
from tallyhouse.operators.joins import flag_known
from tallyhouse.operators.skew import fingerprint
from tallyhouse.sources.scratch import materialize

# A key's hash selects one of 2**20 words and three of that word's 64 bits.
_WORD_BITS, _MARK_BITS = 20, 6
_KEY_HASH_BITS = _WORD_BITS + 3 * _MARK_BITS


class KeyPrefilter:
    """Bloom filter that splits rows into candidates (`caught`) and non-matches (`passed`).

    Key columns must have the same types when building and applying the filter.
    """

    def __init__(self, keys: Sequence[str], key_hashes: DataFrame):
        key_hash = col("code")
        by_word = key_hashes.groupBy(_word(key_hash).alias("_word"))
        self._keys = tuple(keys)
        self._bitmap = materialize(
            by_word.agg(bit_or(_marks(key_hash)).alias("_marks"))
        )

    @classmethod
    def of(cls, keys_df: DataFrame) -> Self:
        """Build a filter for the keys in `keys_df`. Matching is null-safe."""
        return cls(
            keys_df.columns, keys_df.select(_key_hash(keys_df.columns).alias("code"))
        )

    @classmethod
    def of_repeats(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Build a filter for the duplicate keys in `rows`."""
        return cls(
            keys,
            rows.groupBy(_key_hash(keys).alias("code")).count().filter("count > 1"),
        )

    @classmethod
    def of_changes(
        cls, before: DataFrame, after: DataFrame, keys: Sequence[str]
    ) -> Self:
        """Build a filter for keys whose rows differ in the `null_safe_hash` of `before.columns`."""
        hash_cols = [
            _key_hash(keys).alias("code"),
            null_safe_hash(before.columns).alias("content"),
        ]
        combined = before.select(*hash_cols, lit(-1).alias("net")).union(
            after.select(*hash_cols, lit(1))
        )
        net_counts = combined.groupBy("code", "content").agg(F.sum("net").alias("net"))
        return cls(keys, net_counts.filter("net != 0"))

    def caught(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter. Equal keys always get the same result."""
        return self._sift(rows, "left_semi")

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the remaining rows, whose keys are definitely not in the filter."""
        return self._sift(rows, "left_anti")

    def flagged(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Return all rows in a single scan, with `flag_col` true for candidate matches."""
        flagged_df = self._sift(rows, "left").withColumn(flag_col, isnotnull("_word"))
        return flagged_df.drop(*self._bitmap.columns)

    def _sift(self, rows: DataFrame, how: str) -> DataFrame:
        key_hash = _key_hash(self._keys)
        all_bits_set = bitwise_not("_marks").bitwiseAND(_marks(key_hash)) == 0
        return rows.join(
            broadcast(self._bitmap),
            [_word(key_hash) == col("_word"), all_bits_set],
            how,
        )


def flag_known_with_prefilter(
    rows: DataFrame,
    known: DataFrame,
    key: str,
    flag_col: str,
    store_doubtful: bool = False,
) -> DataFrame:
    """Apply `flag_known`, shuffling only the rows whose key may be unknown.

    Intended for large inputs that are cheap to scan. `store_doubtful` materializes the candidate
    rows, so each consumer of the result scans `rows` once instead of twice.
    """
    # Spark would push an anti join below `distinct`, which would shuffle the key of every row.
    all_keys = rows.select(key, lit(False).alias(flag_col)).union(
        known.select(key, isnotnull(key))
    )
    key_flags = all_keys.groupBy(key).agg(bool_or(flag_col).alias(flag_col))
    unknown_filter = KeyPrefilter.of(key_flags.filter(~col(flag_col)).select(key))
    candidates = unknown_filter.caught(rows)
    flagged_df = flag_known(
        materialize(candidates) if store_doubtful else candidates, known, key, flag_col
    )
    return (
        unknown_filter.passed(rows)
        .withColumn(flag_col, lit(True))
        .unionByName(flagged_df)
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return fingerprint(keys).bitwiseAND(2**_KEY_HASH_BITS - 1)


def _word(key_hash: Column) -> Column:
    return key_hash.bitwiseAND(2**_WORD_BITS - 1)


def _marks(key_hash: Column) -> Column:
    mask, one = lit(0), lit(1).cast("long")
    for offset in range(_WORD_BITS, _KEY_HASH_BITS, _MARK_BITS):
        bit_index = (
            shiftright(key_hash, offset).bitwiseAND(2**_MARK_BITS - 1).cast("int")
        )
        mask = mask.bitwiseOR(call_function("shiftleft", one, bit_index))
    return mask
