"""Incremental exact deduplication of a corpus stored as immutable snapshots.

Each new batch is grouped by the SHA-256 digest of its texts and written as a separate snapshot.
Its digests are then prefiltered with the binary fuse filters of every earlier snapshot. Only the
candidates that pass are joined to that snapshot's buckets and verified by comparing the texts.
Texts are shuffled once, on write, and the filters are sharded, so nothing that grows with the
corpus is broadcast.

Texts are duplicates if they are identical after lowercasing A-Z. Among duplicates, the row with the
largest `doc_id` is kept. Null ids rank lowest, and a row hash breaks ties.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    lower,
    max_by,
    pmod,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.llm.columns import (
    ascii_lower,
    content_hash,
    prevent_inlining,
    record,
    make_temp_column_names,
    text_or_empty,
)
from tallyhouse.llm.fuse_filter import FuseFilter
from tallyhouse.llm.shuffles import salted_join, checkpoint_and_release_shuffles
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.skew import get_shuffle_partitions
from tallyhouse.session import run_together
from tallyhouse.sources.buckets import read_buckets, write_buckets
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import new_folder

_DIGESTS_PER_FILTER = 500_000
_FILTER_SCHEMA = "shard int, seed long, segment_length long, cells binary"


@dataclass(frozen=True)
class Snapshot:
    """An immutable batch: the row count (`copies`) and `best` row per `digest`, plus filters."""

    entries: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def seal(cls, docs: DataFrame, path: str) -> Self:
        """Group a batch by digest and write it to a new directory as an immutable snapshot."""
        spark = docs.sparkSession
        num_buckets = get_shuffle_partitions(docs.sparkSession)
        rank = struct("doc_id", content_hash(docs).alias("content"))
        entries = (
            docs.select(
                _text_digest().alias("digest"),
                rank.alias("rank"),
                struct("*").alias("row"),
            )
            .groupBy("digest")
            .agg(
                count("*").alias("copies"),
                F.max("rank").alias("rank"),
                max_by("row", "rank").alias("best"),
            )
        )
        write_buckets(entries, f"{path}/entries", "digest", num_buckets)
        digests = spark.read.schema("digest binary").parquet(f"{path}/entries")
        num_shards = max(num_buckets, math.ceil(digests.count() / _DIGESTS_PER_FILTER))
        filters = _group_by_shard(digests, num_shards).applyInArrow(
            _build_filter, _FILTER_SCHEMA
        )
        filters.write.parquet(f"{path}/filters")
        layout = {
            "buckets": num_buckets,
            "shards": num_shards,
            "schema": entries.schema.jsonValue(),
        }
        Folder(spark, path).write_text("layout.json", json.dumps(layout))
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load a snapshot written by this or an earlier Spark application."""
        layout = json.loads(Folder(spark, path).read_text("layout.json"))
        schema = StructType.fromJson(layout["schema"])
        entries = read_buckets(
            spark, f"{path}/entries", schema, "digest", layout["buckets"]
        )
        filters = spark.read.schema(_FILTER_SCHEMA).parquet(f"{path}/filters")
        return cls(entries, filters, layout["shards"])

    def screen(self, digests: DataFrame) -> DataFrame:
        """Filter distinct digests to those possibly in the snapshot (~1/256 false positive rate)."""
        cogrouped = _group_by_shard(digests, self.shards).cogroup(
            self.filters.groupBy("shard")
        )
        return cogrouped.applyInArrow(_apply_filter, "digest binary")

    def shared_with(self, incoming: Self) -> DataFrame:
        """Return the `digest` and the `stored` and `incoming` entries of texts in both snapshots."""

        def select_entries(snapshot: Snapshot, alias: str) -> DataFrame:
            text = coalesce("best.text", lit("")).alias("text")
            return snapshot.entries.select(
                "digest", struct("copies", "rank", text).alias(alias)
            )

        texts_match = ascii_lower(col("stored.text")) == ascii_lower(
            col("incoming.text")
        )
        return (
            self.screen(incoming.entries)
            .join(select_entries(self, "stored"), "digest")
            .join(select_entries(incoming, "incoming"), "digest")
            # Keep this predicate out of the join keys so that they still match the bucket keys.
            .withColumn("is_same", prevent_inlining(texts_match))
            .filter("is_same")
            .drop("is_same")
        )


def filter_new_documents(
    incoming: Snapshot, previous_snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Return one row for each incoming text that is not in any previous snapshot."""
    entries = incoming.entries
    for snapshot in previous_snapshots:
        existing_digests = checkpoint_and_release_shuffles(
            snapshot.shared_with(incoming).select("digest")
        )
        entries = entries.join(existing_digests, "digest", "anti")
    return entries.select("best.*")


def mark_copies(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Flag exact duplicates by adding `keep_id`, `group_size`, `kept` and `text_sha256`.

    `batches` sets how many batches the input is split into and does not affect the result. Null and
    empty texts form one group. Exactly one row per group is kept, even among identical rows.
    """
    key_col, hash_col, group_col = make_temp_column_names(
        docs, "place", "content", "group"
    )
    groups = _groups(_write_batch_snapshots(docs, batches)).select(
        struct("batch", "digest").alias(key_col),
        struct("winner", "copies").alias(group_col),
    )
    join_key = struct(_batch_id(batches).alias("batch"), _text_digest().alias("digest"))
    keyed_docs = docs.withColumn(hash_col, content_hash(docs)).withColumn(
        key_col, prevent_inlining(join_key)
    )
    top_rank = col(group_col)["winner"]
    row_num = row_number().over(
        Window.partitionBy(key_col, "doc_id").orderBy(desc(hash_col))
    )
    output_columns = {
        "keep_id": top_rank["doc_id"],
        "group_size": col(group_col)["copies"],
        "kept": top_rank["doc_id"].eqNullSafe(col("doc_id")) & (row_num == 1),
        "text_sha256": lower(F.hex(col(key_col)["digest"])),
    }
    joined = salted_join(
        keyed_docs, groups, key_col, col(hash_col), size=f"{group_col}.copies"
    )
    return joined.withColumns(output_columns).drop(key_col, hash_col, group_col)


def drop_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return the rows that `mark_copies` keeps, unchanged and read directly from the snapshots."""
    snapshots = _write_batch_snapshots(docs, batches)
    duplicates = _groups(snapshots).filter("NOT wins")
    return union_all(
        snapshot.entries.join(
            duplicates.filter(col("batch") == batch_id), "digest", "anti"
        )
        for batch_id, snapshot in enumerate(snapshots)
    ).select("best.*")


def _text_digest() -> Column:
    return unhex(sha2(ascii_lower(text_or_empty()), 256))


def _batch_id(batches: int) -> Column:
    return pmod(F.hash("doc_id"), lit(batches))


def _write_batch_snapshots(docs: DataFrame, batches: int) -> list[Snapshot]:
    spark = docs.sparkSession
    path = new_folder(spark, "snapshots")
    write_jobs = (
        partial(
            Snapshot.seal,
            docs.filter(_batch_id(batches) == batch_id),
            f"{path}/{batch_id}",
        )
        for batch_id in range(batches)
    )
    try:
        return run_together(spark, *write_jobs)
    finally:
        Folder(spark, path).remove_on_exit()


def _groups(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Aggregate duplicate groups across snapshots, with one row per `batch` and `digest`.

    `copies` is the row count over all batches, `winner` is the highest rank, and `wins` is true if
    this batch contains the top-ranked row.
    """

    def make_occurrence(
        batch_id: int, entry: Column, is_same_batch: bool = False
    ) -> Column:
        return record(
            batch=lit(batch_id),
            copies=entry.copies,
            rank=entry.rank,
            own=lit(is_same_batch),
        )

    batch_entry = struct("copies", "rank")
    stored = col("stored")
    incoming = col("incoming")
    occurrences = [
        snapshot.entries.select(
            "digest",
            inline(array(make_occurrence(batch_id, batch_entry, is_same_batch=True))),
        )
        for batch_id, snapshot in enumerate(snapshots)
    ]
    for old_id, new_id in combinations(range(len(snapshots)), 2):
        cross_batch_rows = inline(
            array(make_occurrence(old_id, incoming), make_occurrence(new_id, stored))
        )
        occurrences.append(
            snapshots[old_id]
            .shared_with(snapshots[new_id])
            .select("digest", cross_batch_rows)
        )
    return checkpoint_and_release_shuffles(
        union_all(occurrences)
        .groupBy("batch", "digest")
        .agg(
            F.sum("copies").alias("copies"),
            F.max("rank").alias("winner"),
            max_by("own", "rank").alias("wins"),
        )
    )


def _group_by_shard(digests: DataFrame, num_shards: int) -> GroupedData:
    key = xxhash64("digest")
    shard = pmod(key, lit(num_shards)).cast("int")
    return digests.select(shard.alias("shard"), key.alias("key"), "digest").groupBy(
        "shard"
    )


def _build_filter(digests: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(digests["key"].to_numpy().view(np.uint64))
    return pa.table(
        {
            "shard": digests["shard"][:1],
            "seed": [fuse_filter.seed],
            "segment_length": [fuse_filter.segment_length],
            "cells": [fuse_filter.cells.tobytes()],
        }
    )


def _apply_filter(digests: pa.Table, filters: pa.Table) -> pa.Table:
    if not len(filters) or not len(digests):
        return digests.select(["digest"]).slice(0, 0)
    (filter_row,) = filters.to_pylist()
    cells = np.frombuffer(filter_row["cells"], np.uint8)
    fuse_filter = FuseFilter(filter_row["seed"], filter_row["segment_length"], cells)
    candidate_mask = fuse_filter.may_contain(digests["key"].to_numpy().view(np.uint64))
    return digests.select(["digest"]).filter(candidate_mask)
