"""Partitioned Parquet tables with atomic updates, using the write-audit-publish pattern.

Overwriting Parquet in place loses rows if a job fails midway. Instead, each update is written to a
new directory and committed with a small JSON manifest listing every partition's directories. The
manifest also records the progress of each source, which makes updates idempotent. Writes either
append rows or replace whole partitions. Concurrent writers are not supported.

    <table>/_published/<version>.json
    <table>/_write=<id>/<partition>=<value>/*.parquet
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field, replace
from functools import lru_cache
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count,
    expr,
    lit,
    size,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyhouse.operators.skew import get_hot_key_threshold
from tallyhouse.sources.buckets import bucket_count
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import COMPRESSION
from tallyhouse.sources.splits import small_splits

_POINTER = "_published/latest"

# Shuffle before writing if the average output file would otherwise have fewer rows than this.
MIN_ROWS_PER_FILE = 10_000

Progress = Mapping[str, int]
Check = Callable[[DataFrame], None]
# Maps each partition value to the write directories that contain its rows.
_PartitionManifest = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Layout:
    """Physical layout: an integer `partition` expression and a `sort_by` order within partitions.

    Both are SQL. `{buckets}` is replaced with `bucket_count` when the table is created.
    If the partition is a plain column, filters on it benefit from partition pruning.
    """

    partition: str = "0"
    sort_by: Sequence[str] = ()
    row_group_bytes: int = 16 * 2**20


@dataclass(frozen=True)
class WritePlan:
    """Rows to write, split by whether they need a shuffle.

    `staying` rows are already clustered by partition and are written by the tasks that read them,
    using `small_splits`. Only `moving` rows are shuffled first.
    """

    staying: DataFrame
    moving: DataFrame | None = None

    @property
    def schema(self) -> StructType:
        """The merged schema of both DataFrames."""
        return _union_optional(self.staying, self.moving).schema


@dataclass(frozen=True)
class _TableState:
    layout: Layout
    description: str
    schema: str = StructType().json()
    contents: _PartitionManifest = field(default_factory=dict)
    absorbed: Progress = field(default_factory=dict)
    last_change: int = 0


@dataclass(frozen=True)
class TableChanges:
    """Directories added and removed between versions. Both include replaced partitions in full."""

    table: "Table"
    gained: _PartitionManifest
    lost: _PartitionManifest

    @property
    def added(self) -> DataFrame:
        """The rows in the added directories."""
        return self.table.read_folders(self.gained)

    @property
    def removed(self) -> DataFrame:
        """The rows in the removed directories, which must not have been purged."""
        return self.table.read_folders(self.lost)

    @property
    def only_added(self) -> bool:
        """Whether the changes are append-only, with no partition replaced."""
        return not self.lost

    @property
    def current(self) -> DataFrame:
        """All rows of the table after the changes."""
        return self.table.read()

    @property
    def touched(self) -> DataFrame:
        """The union of the added and removed rows."""
        return self.added.union(self.removed)


class Table:
    """A versioned Parquet table. `layout` and `description` apply only when it is first created.

    A write is a no-op if its `progress` is already committed. Its `check` validates the new rows
    as written, and can raise to abort the commit. Writes never delete files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout = Layout(),
        description: str = "",
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.name = self.folder.path.rsplit("/", 1)[-1]
        partition = layout.partition.format(buckets=bucket_count(spark))
        self._unborn = _TableState(replace(layout, partition=partition), description)
        pointer = (
            self.folder.read_text(_POINTER) if self.folder.exists(_POINTER) else ""
        )
        self._last_seen = int(pointer or 0)
        self._own_writes: set[str] = set()
        self._load = lru_cache(maxsize=4)(self._load_state)
        self._scan = lru_cache(maxsize=8)(self._scan_folders)

    @property
    def version(self) -> int:
        """The latest committed version, or 0 if there is none. The pointer file may lag behind."""
        version = self._last_seen
        while self.folder.exists(_state_file(version + 1)):
            version += 1
        self._last_seen = version
        return version

    @property
    def partitions(self) -> list[int]:
        """The values of the non-empty partitions."""
        return sorted(map(int, self._latest.contents))

    @property
    def layout(self) -> Layout:
        """The table's physical layout."""
        return self._latest.layout

    @property
    def partition(self) -> Column:
        """The expression that computes a row's partition value."""
        return coalesce(expr(self._latest.layout.partition), lit(0)).cast("int")

    @property
    def description(self) -> str:
        """The description stored in the table metadata."""
        return self._latest.description

    @property
    def columns(self) -> list[str]:
        """The column names in the current schema."""
        return _parse_schema(self._latest.schema).names

    @property
    def absorbed(self) -> Progress:
        """The last batch or version processed from each source."""
        return self._latest.absorbed

    @property
    def progress(self) -> Progress:
        """The progress a downstream table records once it is up to date with this one."""
        return {self.name: self._latest.last_change}

    def has_absorbed(self, progress: Progress | None) -> bool:
        """Return whether updates up to `progress` have already been committed."""
        applied = self.absorbed
        return bool(progress) and all(
            applied.get(key, -1) >= n for key, n in progress.items()
        )

    def partitions_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values of the rows in `df`."""
        return sorted(
            value for (value,) in df.select(self.partition).distinct().collect()
        )

    def can_take_in_place(self, df: DataFrame) -> bool:
        """Return whether `df` is large and can skip the shuffle without many small output files."""
        task = spark_partition_id().alias("task")
        partition = self.partition.alias("partition")
        files = df.select(task, partition).groupBy("task", "partition").count()
        n_rows = zeroifnull(F.sum("count"))
        n_files = count("*")
        has_few_files = n_files <= size(collect_set("task")) + 2 * size(
            collect_set("partition")
        )
        has_large_files = n_rows >= n_files * MIN_ROWS_PER_FILE
        result = files.agg(
            (n_rows > get_hot_key_threshold(self.spark))
            & (has_few_files | has_large_files)
        )
        with small_splits(self.spark):
            return result.first()[0]

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later updates."""
        if not self.version:
            raise FileNotFoundError(f"there is no table in {self.folder.path}")
        manifest = self._latest.contents
        selected = manifest if partitions is None else map(str, partitions)
        return self.read_folders({value: manifest.get(value, ()) for value in selected})

    def read_folders(self, manifest: _PartitionManifest) -> DataFrame:
        """Read the directories listed in `manifest` using the current schema."""
        return self._read(manifest, self._latest)

    def changes_since(self, version: int) -> TableChanges:
        """Return the changes since `version`, skipping maintenance commits directly after it."""
        while version < self.version and self._load(version + 1).last_change <= version:
            version += 1
        old = self._load(version).contents
        new = self._latest.contents
        return TableChanges(
            self, gained=_subtract_manifest(new, old), lost=_subtract_manifest(old, new)
        )

    def news_for(self, downstream: "Table") -> DataFrame:
        """Return the rows added since `downstream` last processed this table (initially all)."""
        return self.changes_since(downstream.absorbed.get(self.name, 0)).added

    def create(self, schema: str) -> Self:
        """Create an empty table if it does not exist."""
        if not self.version:
            self._publish(
                1, replace(self._unborn, schema=StructType.fromDDL(schema).json())
            )
        return self

    def record(self, progress: Progress) -> Self:
        """Commit source progress without changing any data."""
        merged_progress = {**self.absorbed, **progress}
        self._publish(self.version + 1, replace(self._latest, absorbed=merged_progress))
        return self

    def append(
        self,
        data: DataFrame | WritePlan,
        progress: Progress | None = None,
        check: Check | None = None,
    ) -> Self:
        """Append rows. New columns are merged into the schema and are null in existing rows."""
        return self.replace([], data, progress, check)

    def overwrite(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        check: Check | None = None,
    ) -> Self:
        """Replace the table's contents with `df`."""
        return self.replace(self.partitions, df, progress, check)

    def replace(
        self,
        partitions: Collection[int],
        data: DataFrame | WritePlan,
        progress: Progress | None = None,
        check: Check | None = None,
        file_per: Column | None = None,
        is_upkeep: bool = False,
    ) -> Self:
        """Atomically drop `partitions` and append `data`, whose rows may belong to any partition.

        Each value of `file_per` is written to a separate file. `is_upkeep` marks a maintenance
        commit, which downstream tables do not see as a change, so they must be up to date first.
        """
        if self.has_absorbed(progress):
            return self
        version, previous = self.version + 1, self._latest
        dropped = set(map(str, partitions))
        retained = {
            value: dirs
            for value, dirs in previous.contents.items()
            if value not in dropped
        }
        fields = [
            *(_parse_schema(previous.schema) if retained else []),
            *data.schema.toNullable(),
        ]
        state = replace(
            previous,
            schema=StructType(
                list({column.name: column for column in fields}.values())
            ).json(),
            absorbed={**previous.absorbed, **(progress or {})},
            last_change=previous.last_change if is_upkeep else version,
        )
        written = self._write(data, state, file_per)
        if check:
            check(self._read(written, state))
        updated = {
            value: [*retained.get(value, ()), *dirs] for value, dirs in written.items()
        }
        self._publish(version, replace(state, contents=retained | updated))
        return self

    def stage(self, df: DataFrame) -> DataFrame:
        """Write a small subset of the table's rows to uncommitted directories and read it back.

        Unlike a temporary file, the copy stays in the table directory, where `purge` can find it.
        """
        state = self._latest
        return self._read(self._write(WritePlan(df), state, file_per=None), state)

    def purge(self) -> list[str]:
        """Delete unreferenced directories written by this instance.

        Unreferenced directories from earlier runs are never deleted: their full paths are returned
        for the storage owner to remove. Downstream tables must be up to date first.
        """
        unused = set(self.folder.glob("_write=*/{*=*,_temporary}"))
        unused -= set(_partition_paths(self._latest.contents, self._latest))
        self._scan.cache_clear()
        owned = {name for name in unused if name.split("/")[0] in self._own_writes}
        for name in owned:
            self.folder.remove(name)
        return sorted(f"{self.folder.path}/{name}" for name in unused - owned)

    @property
    def _latest(self) -> _TableState:
        return self._load(self.version)

    def _write(
        self, data: DataFrame | WritePlan, state: _TableState, file_per: Column | None
    ) -> _PartitionManifest:
        write_dir = f"_write={uuid4().hex}"
        layout = state.layout
        partition_col = _partition_column(state)
        self._own_writes.add(write_dir)
        inputs = (
            (data.staying, data.moving) if isinstance(data, WritePlan) else (None, data)
        )
        clustered, unclustered = (
            df and df.withColumn(partition_col, self.partition) for df in inputs
        )
        partition_cols = [partition_col]
        if file_per is not None:
            partition_cols.append("_file")
            data = (
                _union_optional(clustered, unclustered)
                .withColumn("_file", file_per)
                .repartition(*partition_cols)
            )
        elif layout.sort_by:
            sort_cols = [partition_col, *map(expr, layout.sort_by)]
            data = _union_optional(
                clustered, unclustered and unclustered.repartitionByRange(*sort_cols)
            )
            data = data.sortWithinPartitions(*sort_cols)
        elif layout.partition != Layout.partition:
            data = _union_optional(
                clustered, unclustered and unclustered.hint("rebalance", partition_col)
            )
        else:
            data = _union_optional(clustered, unclustered)
        options = {**COMPRESSION, "parquet.block.size": layout.row_group_bytes}
        writer = data.write.options(**options).partitionBy(*partition_cols)
        with small_splits(self.spark) if clustered else nullcontext():
            writer.parquet(f"{self.folder.path}/{write_dir}")
        return {
            name.rsplit("=", 1)[1]: [write_dir]
            for name in self.folder.glob(f"{write_dir}/{partition_col}=*")
        }

    def _publish(self, version: int, state: _TableState) -> None:
        temp_path = f"_published/draft-{uuid4().hex}"
        self.folder.write_text(temp_path, json.dumps(asdict(state)))
        self.folder.move(temp_path, f"{self.folder.path}/{_state_file(version)}")
        self.folder.write_text(_POINTER, str(version))

    def _read(self, manifest: _PartitionManifest, state: _TableState) -> DataFrame:
        return self._scan(
            tuple(_partition_paths(manifest, state)),
            state.schema,
            _partition_column(state),
        )

    def _scan_folders(
        self, dirs: tuple[str, ...], schema_json: str, partition_col: str
    ) -> DataFrame:
        schema = _parse_schema(schema_json)
        paths = [f"{self.folder.path}/{name}" for name in dirs]
        if not paths:
            empty_df = self.spark.range(0).filter("false")
            return empty_df.select(lit(None).cast(schema).alias("row")).select("row.*")
        if partition_col not in schema.names:
            return self.spark.read.schema(schema).parquet(
                *paths, recursiveFileLookup=True
            )
        reader = self.spark.read.schema(
            _parse_schema(schema_json).add("_write", "string")
        )
        return (
            reader.option("basePath", self.folder.path)
            .parquet(*paths)
            .select(schema.names)
        )

    def _load_state(self, version: int) -> _TableState:
        if not version:
            return self._unborn
        metadata = json.loads(self.folder.read_text(_state_file(version)))
        return _TableState(**{**metadata, "layout": Layout(**metadata["layout"])})


def _union_optional(left: DataFrame | None, right: DataFrame | None) -> DataFrame:
    return (
        left.unionByName(right, allowMissingColumns=True)
        if left and right
        else left or right
    )


def _partition_column(state: _TableState) -> str:
    return state.layout.partition if state.layout.partition.isidentifier() else "_part"


def _partition_paths(manifest: _PartitionManifest, state: _TableState) -> list[str]:
    return sorted(
        f"{d}/{_partition_column(state)}={value}"
        for value, dirs in manifest.items()
        for d in dirs
    )


def _subtract_manifest(
    manifest: _PartitionManifest, other: _PartitionManifest
) -> _PartitionManifest:
    remaining = {
        value: set(dirs) - set(other.get(value, ())) for value, dirs in manifest.items()
    }
    return {value: sorted(dirs) for value, dirs in remaining.items() if dirs}


def _state_file(version: int) -> str:
    return f"_published/{version:010d}.json"


def _parse_schema(schema_json: str) -> StructType:
    return StructType.fromJson(json.loads(schema_json))
