"""Cache small results across the steps of a run, keyed by the versions of their source tables."""

from collections.abc import Callable, Hashable, Iterable
from threading import Lock

from pyspark.sql import DataFrame

from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse


class SummaryCache:
    """Cache of results derived only from stored tables, backed by this application's temp files.

    Committed directories are immutable, so a summary is valid until a source table commits again.
    """

    def __init__(self):
        self._stored: dict[Hashable, DataFrame] = {}
        self._locks: dict[Hashable, Lock] = {}

    def of(
        self,
        warehouse: Warehouse,
        source_names: Iterable[str],
        summarize: Callable[..., DataFrame],
        *args: Hashable,
    ) -> DataFrame:
        """Return `summarize(warehouse, *args)`, computed once per version of its source tables.

        `source_names` must list every table it reads, including any that may not exist yet.
        """
        versions = tuple(warehouse.table(name).version for name in source_names)
        key = (summarize, warehouse, args, versions)
        with self._locks.setdefault(key, Lock()):
            if key not in self._stored:
                self._stored[key] = materialize(summarize(warehouse, *args))
            return self._stored[key]
