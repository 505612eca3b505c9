"""Mix sources to target weights, with an exact token budget for each.

Each source's documents are ordered by a seeded hash, and a running total of their sizes is
computed. The source is repeated for as many full epochs as its budget allows, followed by a partial
epoch that ends where the running total reaches the remaining budget. Only built-in DataFrame
functions are used.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_extract_all,
    sequence,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    make_temp_column_names,
    text_or_empty,
    word_count,
)
from tallyhouse.llm.shuffles import PrefixSums, checkpoint_and_release_shuffles
from tallyhouse.operators.ordered import OrderedGroups, running_sum

# Adds a `weight` column to a DataFrame that has one row per `source`, with its `source_size`.
Weighting = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Weight sources by name, using `default_weight` for unlisted sources and the null source."""
    if min([default_weight, *weights.values()]) < 0:
        raise ValueError("weights cannot be negative")

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_map = create_map(
            *(lit(part) for entry in weights.items() for part in entry)
        )
        weight = try_element_at(weight_map.cast("map<string, double>"), col("source"))
        return sources.withColumn("weight", coalesce(weight, lit(default_weight)))

    return assign_weights


def round_robin_weights(cycle: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources in code point order, nulls last."""
    if min(cycle, default=-1) < 0:
        raise ValueError(
            "the cycle needs at least one weight, and none can be negative"
        )

    def assign_weights(sources: DataFrame) -> DataFrame:
        sources = sources.withColumn("unnamed", isnull("source"))
        ordered_groups = OrderedGroups.plan(sources, [], ["unnamed", "source"])
        cycle_index = (col("turn") % len(cycle)).cast("int")
        weight = get(lit(list(map(float, cycle))), cycle_index)
        return ordered_groups.before(sources, turn=running_sum(lit(1))).withColumn(
            "weight", weight
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: int = 4,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add `size`, `source_size`, the source's `target`, and the amount `taken` from each row.

    The total budget, `budget_share` times the corpus size, is allocated to sources by weight. Each
    source is capped at `max_epochs` times its size, and the excess is redistributed to the others.
    Per source, `taken` sums to exactly the rounded target. `size` defaults to the word count.

    A null source forms its own group. Null and negative sizes count as 0, and those documents are
    never sampled. Rows with null ids and duplicate rows are treated like any other row.
    """
    size = (
        word_count(text_or_empty())
        if size is None
        else greatest(size.cast("long"), lit(0))
    )
    sort_key = xxhash64(lit(seed), "doc_id", text_or_empty())
    prefix_sums = PrefixSums(docs, col("source").cast("string"), sort_key, size)
    sources = weighting(prefix_sums.totals().toDF("source", "source_size"))
    targets = _allocate_source_targets(
        checkpoint_and_release_shuffles(sources), budget_share, max_epochs
    )
    (stats_col,) = make_temp_column_names(docs, "place")
    stats = col(stats_col)
    budget = F.round(stats["target"]).cast("long")
    epoch_size = greatest(stats["source_size"], lit(1))
    partial_epoch_amount = least(
        greatest(budget % epoch_size - stats["before"], lit(0)), stats["amount"]
    )
    output_columns = {
        "size": stats["amount"],
        "source_size": stats["source_size"],
        "target": stats["target"],
        "taken": call_function("div", budget, epoch_size) * stats["amount"]
        + partial_epoch_amount,
    }
    targets = targets.select(col("source").alias("group"), "source_size", "target")
    return (
        prefix_sums.attach(stats_col, targets)
        .withColumns(output_columns)
        .drop(stats_col)
    )


def apply_mix(plan_df: DataFrame) -> DataFrame:
    """Expand a word-based mix plan into one row per document and zero-based `epoch`.

    At most one row per source is truncated, after the word that completes the budget.
    """
    num_epochs = ceil(col("taken") / col("size"))
    remaining_words = col("taken") - col("epoch") * col("size")
    spaced_words = regexp_extract_all(
        "text", lit(rf"\G[{WHITESPACE_CHARS}]*{WORD_PATTERN}"), 0
    )
    truncated_text = array_join(
        F.slice(spaced_words, 1, remaining_words.cast("int")), ""
    )
    return (
        plan_df.filter(col("taken") > 0)
        .withColumn("epoch", explode(sequence(lit(0), num_epochs - 1)))
        .withColumn(
            "text",
            when(remaining_words < col("size"), truncated_text).otherwise(col("text")),
        )
    )


def _allocate_source_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate by water-filling: raise tokens per unit weight until no more sources are capped."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = cap < weight * level
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        num_capped, next_level = sources.agg(count_if(is_capped), next_level).first()
        if num_capped == prev_num_capped or next_level is None:
            return sources.withColumn("target", least(cap, weight * level))
        level = max(level, next_level)
        prev_num_capped = num_capped
