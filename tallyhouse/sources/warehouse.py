"""A collection of named tables under one root directory."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import run_together
from tallyhouse.sources.catalog import CATALOG, CatalogEntry
from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import new_folder
from tallyhouse.sources.tables import Check, Layout, Table


class StaleTableError(Exception):
    """A table has unprocessed source changes, so the source's old files must be retained."""


class Warehouse:
    """A directory of tables and the checkpoints of the streams that write to them.

    Tables are created from their catalog entries, with optional layout overrides in `layouts`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layouts: Mapping[str, Layout] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._layouts = layouts or {}
        self._tables: dict[str, Table] = {}

    @classmethod
    def fresh(
        cls, spark: SparkSession, layouts: Mapping[str, Layout] | None = None
    ) -> Self:
        """Create an empty warehouse under the cluster's shared directory."""
        return cls(spark, new_folder(spark, "warehouse"), layouts)

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        if name not in self._tables:
            entry = CATALOG.get(name, CatalogEntry())
            layout = self._layouts.get(name, entry.layout)
            table = Table(self.spark, f"{self.path}/{name}", layout, entry.description)
            self._tables.setdefault(name, table)
        return self._tables[name]

    def tables(self) -> list[Table]:
        """Return all existing tables, sorted by name."""
        logs = sorted(Folder(self.spark, self.path).glob("*/_published"))
        return [
            table for log in logs if (table := self.table(log.split("/")[0])).version
        ]

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(name).read()

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view with the same name."""
        for table in self.tables():
            table.read().createOrReplaceTempView(table.name)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location of the named stream."""
        return f"{self.path}/checkpoints/{stream_name}"

    def run_together(self, *steps: Callable[[Self], object]) -> list:
        """Run independent steps concurrently on this warehouse and return their results."""
        return run_together(self.spark, *(partial(step, self) for step in steps))

    def require_caught_up(self, *sources: Table) -> None:
        """Raise `StaleTableError` if a downstream table has unprocessed changes from `sources`."""
        stale_tables = [
            table.name
            for table in self.tables()
            if any(
                s.name in table.absorbed and not table.has_absorbed(s.progress)
                for s in sources
            )
        ]
        if stale_tables:
            raise StaleTableError(
                f"refresh these tables first: {', '.join(stale_tables)}"
            )


def store_result(
    name: str, df: DataFrame, check: Check | None = None, layout: Layout = Layout()
) -> DataFrame:
    """Write a one-off result to a new warehouse and read it back."""
    table = Warehouse.fresh(df.sparkSession, {name: layout}).table(name)
    return table.overwrite(df, check=check).read()
