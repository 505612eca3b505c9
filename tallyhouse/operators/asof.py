"""As-of join: match each event to the latest state at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tallyhouse.operators.joins import union_all
from tallyhouse.operators.ordered import OrderedGroups, running_max


def asof_join(
    events_df: DataFrame,
    states_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    skew_reference_df: DataFrame | None = None,
) -> DataFrame:
    """Join each event to its key's latest state, with null state columns if none exists yet.

    Both inputs must have `keys` and `time_col`. Ties on time go to the state with the greatest
    values in its other columns. Events and states are unioned into one ordered sequence per key,
    avoiding a range join that would compare each event with every state for its key.

    If given, `skew_reference_df` is used to detect hot keys, to avoid computing `events_df` twice.
    """
    state_cols = [name for name in states_df.columns if name not in (*keys, time_col)]
    state = struct(time_col, *state_cols).alias("_state")
    states_df = states_df.select(*keys, time_col, lit(False).alias("_is_event"), state)

    def union_with_states(df: DataFrame) -> DataFrame:
        return union_all([df.withColumn("_is_event", lit(True)), states_df])

    planning_df = union_with_states(
        events_df if skew_reference_df is None else skew_reference_df
    )
    return (
        OrderedGroups.plan(planning_df, keys, [time_col, "_is_event"])
        .before(union_with_states(events_df), _latest=running_max(col("_state")))
        .filter("_is_event")
        .select(
            *events_df.columns,
            *(col("_latest")[name].alias(name) for name in state_cols)
        )
    )
