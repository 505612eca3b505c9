"""Refresh tables incrementally by rewriting only the affected partitions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame

from tallyhouse.operators.joins import null_safe_join, union_all
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import TableChanges, Check, WritePlan, Table
from tallyhouse.sources.warehouse import Warehouse

# The partitions to drop, and the rows to add.
Update = tuple[list[int], DataFrame | WritePlan]


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows whose key is in `keys_df` (null-safe semi join)."""
    return null_safe_join(df, keys_df, keys_df.columns, "left_semi")


def without(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows whose key is not in `keys_df` (null-safe anti join)."""
    return null_safe_join(df, keys_df, keys_df.columns, "left_anti")


class AffectedKeys:
    """The keys affected by an update, which determine the partitions to read and rewrite."""

    def __init__(self, keys_df: DataFrame):
        self.keys = keys_df
        self._partitions: dict[str, list[int]] = {}

    @classmethod
    def by(cls, key: Column | str, *dfs: DataFrame) -> Self:
        """Build from the distinct `key` values in `dfs`, materialized so their size is known."""
        return cls(materialize(union_all(df.select(key) for df in dfs).distinct()))

    def rows_in(self, table: Table) -> DataFrame:
        """Read the table's rows for these keys."""
        return filter_by_keys(table.read(self._partitions_in(table)), self.keys)

    def upsert(self, table: Table, updates_df: DataFrame) -> Update:
        """Return an update that replaces all existing rows for these keys with `updates_df`."""
        if not (partitions := self._partitions_in(table)):
            return [], updates_df
        return partitions, union_all(
            [without(table.read(partitions), self.keys), updates_df]
        )

    def _partitions_in(self, table: Table) -> list[int]:
        partition_spec = str(table.partition)
        if table.partitions and partition_spec not in self._partitions:
            self._partitions[partition_spec] = table.partitions_of(self.keys)
        return self._partitions.get(partition_spec, [])


@dataclass(frozen=True)
class IncrementalTransform:
    """Full and incremental refresh logic for a table derived from source tables.

    `build` takes one DataFrame per source. `update` takes the target table followed by each
    source's `TableChanges`; if omitted, the table is fully rebuilt. `check` validates the rows
    written in either mode.
    """

    build: Callable[..., DataFrame]
    update: Callable[..., Update] | None = None
    check: Check | None = None

    def refresh(
        self, warehouse: Warehouse, name: str, source_names: Sequence[str]
    ) -> Table:
        """Refresh the named table from its sources. Idempotent and safe to retry after failure."""
        target = warehouse.table(name)
        sources = [warehouse.table(source_name) for source_name in source_names]
        # A fully rebuilt table needs no old source directories, so it must not block their cleanup.
        prefix = "" if self.update else "all of "
        progress = {
            prefix + source.name: source.progress[source.name] for source in sources
        }
        if target.has_absorbed(progress):
            return target
        last_processed = target.absorbed
        if not self.update or not progress.keys() <= last_processed.keys():
            df = self.build(*(source.read() for source in sources))
            return target.overwrite(df, progress, self.check)
        changes = (
            source.changes_since(last_processed[source.name]) for source in sources
        )
        return target.replace(*self.update(target, *changes), progress, self.check)


def make_row_level_transform(
    key: str, transform: Callable[[DataFrame], DataFrame]
) -> IncrementalTransform:
    """Create a row-level incremental transform for an unpartitioned table.

    Each output row must depend only on the single source row with the same `key`.
    """

    def update(table: Table, changes: TableChanges) -> Update:
        if changes.only_added:
            return [], transform(changes.added)
        return AffectedKeys(changes.removed.select(key)).upsert(
            table, transform(changes.added)
        )

    return IncrementalTransform(transform, update)
