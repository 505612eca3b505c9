"""Algorithms on undirected graphs, represented as edge lists with `source` and `target` columns."""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.joins import lookup, union_all
from tallyhouse.operators.skew import (
    find_hot_keys,
    get_hot_key_threshold,
    get_shuffle_partitions,
)
from tallyhouse.sources.scratch import materialize

_CHECKPOINT_INTERVAL = 5


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each `node` connected to another node, with an arbitrary label for its `component`.

    Each iteration contracts every node into the node with the smallest hash among itself and its
    neighbours. The graph shrinks by a constant factor on average, so the iteration count is
    logarithmic even for long chains, and the total cost is about twice that of the first iteration.
    Each hash seed is used for two iterations: a hub takes the label of its lowest-hash neighbour
    in the first, and that label propagates to its other neighbours in the second.
    """
    contractions = []
    edges_df = _canonicalize_edges(edges_df)
    relabel = partial(
        _relabel,
        may_have_hubs=edges_df.count() > get_hot_key_threshold(edges_df.sparkSession),
    )
    for step in count():
        if contractions and edges_df.isEmpty():
            break
        source_rank, target_rank = (
            struct(
                xxhash64(lit(step // 2), endpoint).alias("rank"),
                col(endpoint).alias("node"),
            )
            for endpoint in ("source", "target")
        )
        contraction_df = materialize(
            _symmetrize_edges(edges_df)
            .groupBy(col("source").alias("node"))
            .agg(F.min(least(source_rank, target_rank))["node"].alias("component"))
        )
        contractions.append(contraction_df)
        edges_df = _canonicalize_edges(
            relabel(
                relabel(edges_df, "source", contraction_df), "target", contraction_df
            )
        )
    labels = contractions.pop()
    while contractions:
        labels = relabel(contractions.pop(), "component", labels)
    return labels


def personalized_page_rank(
    edges_df: DataFrame, seeds_df: DataFrame, steps: int, damping: float
) -> DataFrame:
    """Compute each `node`'s `score` by propagating the seeds' `base` scores over weighted edges.

    At each step, a node distributes its score to its neighbours in proportion to edge `weight`. Its
    new score is `damping * received + (1 - damping) * base`. Several steps share one query plan,
    and therefore one shuffle of the edges. Hub edges are salted across all partitions.
    """
    edges_df = _symmetrize_edges(materialize(edges_df), "weight")
    nodes_df = materialize(
        union_all([edges_df.select(col("source").alias("node"), "weight"), seeds_df])
        .groupBy("node")
        .agg(
            F.sum("weight").alias("strength"),
            coalesce(F.sum("base"), lit(0.0)).alias("base"),
        )
    )
    hubs = find_hot_keys(edges_df, ["source"])
    n_salts = lit(1)
    if hubs:
        n_salts = when(
            hubs.matches(), get_shuffle_partitions(edges_df.sparkSession)
        ).otherwise(1)
    edges_df = edges_df.withColumn("salt", pmod(F.hash("target"), n_salts))
    restart_df = nodes_df.select(
        "node", "strength", ((1 - damping) * col("base")).alias("score")
    )
    scores_df = nodes_df.withColumnRenamed("base", "score")
    for step in range(steps):
        if step and step % _CHECKPOINT_INTERVAL == 0:
            scores_df = materialize(scores_df)
        outgoing_df = scores_df.filter(col("score") > 0).select(
            col("node").alias("source"), (col("score") / col("strength")).alias("offer")
        )
        outgoing_df = outgoing_df.withColumn(
            "salt", explode(sequence(lit(0), n_salts - 1))
        )
        contributions_df = edges_df.join(outgoing_df, ["source", "salt"]).select(
            col("target").alias("node"),
            (damping * col("offer") * col("weight")).alias("score"),
        )
        scores_df = (
            union_all([contributions_df, restart_df])
            .groupBy("node")
            .agg(F.max("strength").alias("strength"), F.sum("score").alias("score"))
        )
    return scores_df.select("node", "score")


def _symmetrize_edges(edges_df: DataFrame, *extra_cols: str) -> DataFrame:
    reversed_edge = struct(col("target").alias("source"), col("source").alias("target"))
    return edges_df.select(
        inline(array(struct("source", "target"), reversed_edge)), *extra_cols
    )


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    return materialize(
        edges_df.filter(col("source") != col("target"))
        .select(least(*endpoints).alias("source"), greatest(*endpoints).alias("target"))
        .distinct()
    )


def _relabel(
    rows: DataFrame, column: str, labels: DataFrame, may_have_hubs: bool
) -> DataFrame:
    labels = labels.select(col("node").alias(column), col("component").alias("_label"))
    joined_df = (
        lookup(rows, labels, [column])
        if may_have_hubs
        else rows.join(labels, column, "left")
    )
    return joined_df.withColumn(column, coalesce("_label", column)).select(rows.columns)
