"""Build SCD Type 2 history from a CDC log with out-of-order changes, duplicates and deletes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, greatest, isnotnull, struct, when

from tallyhouse.operators.dedup import first_per_key
from tallyhouse.operators.ordered import OrderedGroups, running_max, running_min

START_COLUMN = "__start_at"
END_COLUMN = "__end_at"

OPENS_VERSION = "opens"
CLOSES_VERSION = "closes"
NOOP_DELETE = "idle_delete"
UNCHANGED = "unchanged"


@dataclass(frozen=True)
class ChangeLog:
    """Configuration for a CDC log in which each row is the full after-image of a record.

    Changes to a `key` are ordered by `sequence`, regardless of arrival time. `is_delete` and
    `precedence` are SQL expressions. Ties on sequence number are resolved by preferring deletes,
    then ordering by `precedence`, then by `attributes`. A change that modifies no attributes
    does not open a new version unless `collapse_unchanged` is disabled.
    """

    key: str
    sequence: str
    attributes: tuple[str, ...]
    is_delete: str
    precedence: tuple[str, ...] = ()
    collapse_unchanged: bool = True

    def is_usable(self) -> Column:
        """Return a predicate that matches changes with a non-null key and sequence number."""
        return col(self.key).isNotNull() & col(self.sequence).isNotNull()

    def deletes(self) -> Column:
        """Return a predicate that matches deletes and never evaluates to null."""
        return expr(self.is_delete).eqNullSafe(True)

    def latest(self, changes_df: DataFrame) -> DataFrame:
        """Return the latest change for each key, which may be a delete."""
        order_by = [desc(self.sequence), *self._tie_order()]
        return first_per_key(changes_df.filter(self.is_usable()), [self.key], order_by)

    def winners(self, changes_df: DataFrame) -> DataFrame:
        """Deduplicate changes by key and sequence number."""
        valid_df = changes_df.filter(self.is_usable())
        return first_per_key(valid_df, [self.key, self.sequence], self._tie_order())

    def effects(self, changes_df: DataFrame) -> DataFrame:
        """Return the deduplicated changes, each labelled with its `effect` on the history."""
        effects_df = self._effects(changes_df, self._groups(changes_df))
        return effects_df.withColumn("effect", col("_effect")).drop("_effect")

    def history(
        self, changes_df: DataFrame, change_time: Column | None = None
    ) -> DataFrame:
        """Return one row per version, spanning sequence numbers `START_COLUMN` to `END_COLUMN`.

        The end is null for current versions. If `change_time` is given, also add `valid_from` and
        `valid_to`, clamped so that timestamps never decrease within a key.
        """
        groups = self._groups(changes_df)
        join_keys = [self.key, self.sequence]
        boundaries_df = self._effects(changes_df, groups).filter(
            col("_effect").isin(OPENS_VERSION, CLOSES_VERSION)
        )
        boundary_cols, validity_cols = [self.sequence], []
        if change_time is not None:
            boundaries_df = boundaries_df.withColumn("_time", change_time)
            boundary_cols.append("_time")
        if groups.cuts:
            # Materialize because hot keys are read repeatedly. Omit attributes, which may hold PII.
            boundaries_df = groups.settle(
                boundaries_df.select(self.key, *boundary_cols, "_effect")
            )
        if change_time is not None:
            boundaries_df = groups.before(
                boundaries_df, _reached=running_max(col("_time"))
            )
            valid_from = greatest("_reached", "_time")
            valid_to = when(isnotnull("_next"), greatest(valid_from, "_next._time"))
            validity_cols = [valid_from.alias("valid_from"), valid_to.alias("valid_to")]
        with_next_df = groups.after(
            boundaries_df, _next=running_min(struct(*boundary_cols))
        )
        versions_df = with_next_df.filter(col("_effect") == OPENS_VERSION)
        if groups.cuts:
            versions_df = versions_df.join(
                self.winners(changes_df).select(*join_keys, *self.attributes), join_keys
            )
        return versions_df.select(
            self.key,
            *self.attributes,
            col(self.sequence).alias(START_COLUMN),
            col("_next")[self.sequence].alias(END_COLUMN),
            *validity_cols,
        )

    def _groups(self, changes_df: DataFrame) -> OrderedGroups:
        return OrderedGroups.plan(
            changes_df.filter(self.is_usable()), [self.key], [self.sequence]
        )

    def _tie_order(self) -> list[Column | str]:
        return [self.deletes().desc(), *map(expr, self.precedence), *self.attributes]

    def _effects(self, changes_df: DataFrame, groups: OrderedGroups) -> DataFrame:
        deduplicated_df = self.winners(
            groups.colocate(changes_df.filter(self.is_usable()))
        )
        record = when(~self.deletes(), struct(*self.attributes))
        previous_record = col("_previous.record")
        effect = (
            when(
                self.deletes(),
                when(previous_record.isNull(), NOOP_DELETE).otherwise(CLOSES_VERSION),
            )
            .when(
                record.eqNullSafe(previous_record) & self.collapse_unchanged, UNCHANGED
            )
            .otherwise(OPENS_VERSION)
        )
        sequenced_record = struct(self.sequence, record.alias("record"))
        with_previous_df = groups.before(
            deduplicated_df, _previous=running_max(sequenced_record)
        )
        return with_previous_df.withColumn("_effect", effect).drop("_previous")


def find_overlapping_periods(
    periods_df: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Return periods that end before they start or overlap an earlier period for the same key.

    Periods are half-open intervals, [start, end). A null end means the period is unbounded.
    """
    df = periods_df.select(
        key, start_col, col(end_col).isNull().alias("_open"), end_col
    )
    groups = OrderedGroups.plan(df, [key], [start_col, "_open", end_col])
    counts_df = groups.colocate(df).groupBy(df.columns).count()
    is_duplicate = (col("count") > 1) & ~col(end_col).eqNullSafe(col(start_col))
    overlaps_earlier = col("_reach._open") | (col("_reach")[end_col] > col(start_col))
    return (
        groups.before(counts_df, _reach=running_max(struct("_open", end_col)))
        .filter(is_duplicate | overlaps_earlier | (col(end_col) < col(start_col)))
        .select(key, start_col, end_col)
    )
