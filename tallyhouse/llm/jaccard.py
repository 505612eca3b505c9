"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

1. Count segment frequencies across the corpus and prune sets with more unique segments than the
   maximum difference allowed for a match. This removes most sets. The rest are deduplicated into
   one node per distinct set.
2. Build an inverted index of each node's segments and their one-deletion variants. An exact probe
   proves at least one difference from every set it misses; also probing the one-deletion
   neighbourhood proves two. Each node selects the cheapest probes that reach the required bound,
   with posting list length as the cost. This avoids boilerplate wherever possible.
3. Verify each node against the most representative member of its posting lists. This connects a
   cluster of near duplicates with one comparison per member.
4. Verify all remaining cross-component candidates, so no edge that could change a component is
   missed. Pairs within a component are never generated.

In a dense cluster of variants of one text, nodes just below the threshold cannot avoid long posting
lists and would be paired with the entire cluster. These `crowded` nodes are still found by other
nodes' probes. Pairs of crowded nodes are generated by prefix filtering on their rarest shingles
instead, which is also exact.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import iter_chunk_slices
from tallyhouse.llm.columns import (
    document_join_key,
    make_temp_column_names,
    text_or_empty,
)
from tallyhouse.llm.segments import SimilarityConfig, get_signature_band
from tallyhouse.llm.shuffles import (
    ROWS_PER_SALT,
    salt_count,
    salted_join,
    checkpoint_and_release_shuffles,
)
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.skew import get_shuffle_partitions

# A node is marked `crowded` if it probes a posting list with more than this many other entries.
MAX_POSTING_LIST_LENGTH = 24


@dataclass(frozen=True)
class JaccardJoinResult:
    """Component membership and verified edges from a Jaccard similarity join.

    `members` has each document's `identity`, `n_shingles` and component representative (`leader`).
    `links` has verified pairs (`doc_id`, `other_id`, `jaccard`) of distinct sets, sufficient to
    span the components.
    """

    members: DataFrame
    links: DataFrame


def mark_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the smallest id in the document's connected component.

    Words are compared after ASCII lower-casing. Null texts and texts without words match nothing.
    Null ids sort last. Duplicate rows count as one document, while different texts with the same
    id count as separate documents.
    """
    (member_col,) = make_temp_column_names(docs, "member")
    output_columns = {
        "n_shingles": col(member_col)["n_shingles"],
        "component_id": col(member_col)["leader"]["doc_id"],
    }
    members = jaccard_join(docs, config).members.select(struct("*").alias(member_col))
    joined = docs.join(members, _document_key() == col(member_col)["identity"])
    return joined.withColumns(output_columns).drop(member_col)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row per `mark_near_duplicates` component, choosing the smallest id."""
    (key_col,) = make_temp_column_names(docs, "identity")
    members = jaccard_join(docs, config).members
    leaders = (
        members.filter(col("identity") == col("leader"))
        .select("identity")
        .toDF(key_col)
    )
    leader_docs = docs.withColumn(key_col, _document_key()).join(
        leaders, key_col, "semi"
    )
    return leader_docs.dropDuplicates([key_col]).drop(key_col)


def jaccard_join(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> JaccardJoinResult:
    """Find the connected components formed by document pairs that meet the Jaccard threshold."""
    texts = docs.select(_document_key(), document_join_key(), text_or_empty()).toDF(
        "identity", "owner", "text"
    )
    profiles = _compute_shingle_profiles(texts, config)
    nodes = checkpoint_and_release_shuffles(
        texts.select("identity", "text")
        .join(_find_candidate_sets(texts, profiles, config), "identity")
        .dropDuplicates(["identity"])
        .withColumn("node", monotonically_increasing_id())
    )
    index = _build_inverted_index(nodes, config)
    probes = _allocate_probes(index, config)
    edges = _verify(_pair_with_costliest_neighbour(probes), nodes, config)
    components = checkpoint_and_release_shuffles(connected_components(edges))
    crowded_nodes = nodes.join(
        probes.filter("crowded").select("node").distinct(), "node"
    )
    candidates = _find_index_candidates(components, probes, index, config).union(
        _find_prefix_filter_candidates(components, crowded_nodes, config)
    )
    cross_component_edges = _verify(candidates, nodes, config)
    if not cross_component_edges.isEmpty():
        edges = edges.unionByName(cross_component_edges)
        components = checkpoint_and_release_shuffles(connected_components(edges))
    return JaccardJoinResult(
        _members(profiles, nodes, components), edges.drop("source", "target")
    )


def _document_key() -> Column:
    """Build a sortable key that identifies a document even if its id is null or duplicated."""
    text_hash = xxhash64(text_or_empty()).alias("version")
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", text_hash)


def _compute_shingle_profiles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle set `size` and a `digest` that identifies equal sets."""

    @arrow_udf("size long, digest binary")
    def compute_profile(batch: pa.Array) -> pa.Array:
        sizes, digests = [], []
        for row_slice in iter_chunk_slices(batch):
            hashes, counts = config.hashed_sets(batch[row_slice])
            sizes += counts.tolist()
            digests += map(
                xxhash.xxh3_128_digest, np.split(hashes, np.cumsum(counts))[:-1]
            )
        fields = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())]
        return pa.StructArray.from_arrays(fields, ["size", "digest"])

    profiled = texts.withColumn("set", compute_profile("text"))
    return checkpoint_and_release_shuffles(
        profiled.select("identity", "owner", "set.*").distinct()
    )


def _compute_signatures(
    texts: DataFrame, config: SimilarityConfig, with_deletions: bool
) -> DataFrame:
    """Expand each `text` into one row per signature, passing the other columns through."""
    passthrough_schema = texts.drop("text").schema
    signature_fields = ["signature long", "segment long", "reduced boolean"][
        : 3 if with_deletions else 1
    ]
    passthrough_cols = passthrough_schema.names
    signature_cols = [field.split()[0] for field in signature_fields]

    def explode_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunk_slices(batch["text"])
        ):
            for signatures in config.signatures(
                chunk["text"], with_deletions
            ).to_batches():
                passthrough = chunk.select(passthrough_cols).take(signatures["row"])
                columns = (
                    passthrough.columns + signatures.select(signature_cols).columns
                )
                yield pa.record_batch(columns, names=passthrough_cols + signature_cols)

    return texts.mapInArrow(
        explode_signatures,
        ", ".join([passthrough_schema.toNullable().toDDL(), *signature_fields]),
    )


def _find_candidate_sets(
    texts: DataFrame, profiles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return distinct sets that pass the unique-segment filter, with their smallest document key."""
    unique_segment_counts = checkpoint_and_release_shuffles(
        _compute_signatures(texts.select("owner", "text"), config, with_deletions=False)
        .groupBy("signature")
        .agg(count("*").alias("holders"), F.min("owner").alias("owner"))
        .filter(col("holders") == 1)
        .groupBy("owner", get_signature_band(col("signature")).alias("band"))
        .agg(count("*").alias("unique"))
    )
    size, band = col("size"), col("band")
    # Counts cannot be attributed to a single document when an id is shared, so treat them as zero.
    has_unique_id = count("*").over(Window.partitionBy("owner", "band")) == 1
    return (
        profiles.filter(size > 0)
        .withColumn("band", explode(config.bands(size)))
        .join(unique_segment_counts, ["owner", "band"], "left")
        .withColumn("unique", coalesce(when(has_unique_id, col("unique")), lit(0)))
        .filter(
            col("unique") <= config.tolerance(size, config.largest_partner(size, band))
        )
        .groupBy("digest", "size")
        .agg(F.min("identity").alias("identity"))
    )


def _build_inverted_index(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Index the entries that can match another entry, with posting counts for each signature."""
    # Repartition across all tasks first, because a few nodes fan out into many entries.
    repartitioned = nodes.repartition(
        get_shuffle_partitions(nodes.sparkSession), "node"
    )
    entries = _compute_signatures(
        repartitioned.select("node", "size", "text"), config, True
    )
    posting_counts = entries.groupBy("signature").agg(
        count("*").alias("entries"), count_if(~col("reduced")).alias("wholes")
    )
    can_match = (col("wholes") > 0) & (col("entries") > 1)
    # Keep counts for hot signatures even if they match nothing, so the join can salt them.
    posting_counts = checkpoint_and_release_shuffles(
        posting_counts.filter(can_match | (col("entries") > ROWS_PER_SALT))
    )
    entries_with_counts = salted_join(
        entries, posting_counts, "signature", col("node"), "entries"
    )
    return checkpoint_and_release_shuffles(entries_with_counts.filter(can_match))


def _posting_list_length(is_deletion_list: Column | bool) -> Column:
    return when(lit(is_deletion_list), col("entries") - col("wholes")).otherwise(
        col("wholes")
    )


def _allocate_probes(index: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Select the non-empty posting lists each node must probe to find all its matches.

    Each segment has two probe levels (`proof`), and the second requires the first. A node selects
    the cheapest probes. The probe at rank n (`turn`) is needed only for matches that may differ by
    n or more shingles. The average cost per probe (`expense`) is highest for the set that its
    neighbours are variants of.
    """

    def build_probe(level: int, is_deletion_list: bool) -> Column:
        cost = _posting_list_length(is_deletion_list) - int(level == 1)
        fields = {
            "proof": lit(level),
            "in_reduced": lit(is_deletion_list),
            "cost": cost,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    full_segment_probes = array(build_probe(1, False), build_probe(2, True))
    probe_options = when(col("reduced"), array(build_probe(2, False))).otherwise(
        full_segment_probes
    )
    size, band = col("size"), col("band")
    cumulative_cost = F.sum("cost").over(
        Window.partitionBy("node", band, "segment").orderBy("proof")
    )
    cost_desc_window = Window.partitionBy("node", band).orderBy(
        desc("price"), desc("proof"), "segment"
    )
    required_probes = config.tolerance(size, config.largest_partner(size, band)) + 1
    exact_probe_log_cost = F.sum(when(col("proof") == 1, log1p("cost")))
    return checkpoint_and_release_shuffles(
        index.repartition("node")
        .select(
            "*",
            get_signature_band(col("signature")).alias("band"),
            inline(probe_options),
        )
        .withColumn("price", cumulative_cost)
        .filter(col("price") > 0)
        .withColumn(
            "turn", 2 * config.width(band) - dense_rank().over(cost_desc_window)
        )
        .filter((col("turn") < required_probes) & (col("cost") > 0))
        .withColumn("reduced", col("in_reduced"))
        .withColumn(
            "crowded",
            F.max("cost").over(Window.partitionBy("node")) > MAX_POSTING_LIST_LENGTH,
        )
        .withColumn(
            "expense",
            exact_probe_log_cost.over(Window.partitionBy("node", band))
            / required_probes,
        )
        .select("signature", "reduced", "node", "size", "turn", "expense", "crowded")
    )


def _pair_with_costliest_neighbour(probes: DataFrame) -> DataFrame:
    """Pair each node with the highest-cost node that probes any of the same signatures."""
    max_cost_node = F.max(struct("expense", "node")).alias("dearest")
    signature_stats = checkpoint_and_release_shuffles(
        probes.groupBy("signature").agg(count("*").alias("readers"), max_cost_node)
    )
    probes_with_stats = salted_join(
        probes, signature_stats, "signature", col("node"), "readers"
    )
    return probes_with_stats.groupBy("node").agg(F.max("dearest")["node"])


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(components, "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _find_index_candidates(
    components: DataFrame, probes: DataFrame, index: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair each non-crowded node with members of other components in its probed posting lists."""
    short_posting_lists = index.filter(
        _posting_list_length(col("reduced")) <= MAX_POSTING_LIST_LENGTH + 1
    )
    postings = _with_component(short_posting_lists, components).select(
        "signature", "reduced", struct("node", "size", "component").alias("other")
    )
    size, other = col("size"), col("other")
    min_differences = greatest("turn", F.abs(size - other["size"]))
    return (
        _with_component(probes.filter("NOT crowded"), components)
        .join(postings, ["signature", "reduced"])
        .filter(col("component") != other["component"])
        .filter(min_differences <= config.tolerance(size, other["size"]))
        .select("node", other["node"])
    )


def _find_prefix_filter_candidates(
    components: DataFrame, crowded_nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Generate cross-component candidate pairs using prefix and positional filtering.

    With shingles ordered rarest first, the overlap of two sets is bounded by each set's suffix
    length (`left`), counted from their first common shingle. Nodes with the same shingle,
    component, size and suffix length are pruned as one group (`kind`). Frequent shingles are
    salted on both sides of the join, so no single task processes an entire hot key.
    """
    prefixes = _with_component(
        _select_prefix_shingles(crowded_nodes, config), components
    )
    num_salts = salt_count(crowded_nodes, col("count"))
    node_salt = pmod(F.hash("node"), num_salts)
    size = col("size")
    suffix_length = col("left")
    group_key = col("kind")
    index_prefixes = prefixes.filter(config.links(suffix_length, size, size)).select(
        "shingle",
        "count",
        struct("component", size, suffix_length).alias("kind"),
        node_salt.alias("other_tile"),
        col("node").alias("other"),
    )
    prefix_groups = (
        index_prefixes.groupBy("shingle", "count", "kind")
        .agg(collect_set("other_tile").alias("other_tiles"))
        .withColumn("tile", explode(sequence(lit(0), num_salts - 1)))
    )
    return (
        prefixes.withColumn("tile", node_salt)
        .join(prefix_groups, ["shingle", "tile"])
        .filter(
            (col("component") != group_key["component"]) & (group_key["size"] <= size)
        )
        .filter(
            config.links(
                least(suffix_length, group_key["left"]), size, group_key["size"]
            )
        )
        .withColumn("other_tile", explode("other_tiles"))
        .join(index_prefixes, ["shingle", "kind", "other_tile"])
        .select("node", "other")
    )


def _select_prefix_shingles(
    crowded_nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each node's prefix shingles with their frequency (`count`) among crowded nodes.

    Any match must contain at least one of these shingles.
    """

    @arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        hashes, sizes = zip(
            *(
                config.hashed_sets(texts[row_slice])
                for row_slice in iter_chunk_slices(texts)
            )
        )
        offsets = np.cumsum(np.concatenate([[0], *sizes]))
        return pa.ListArray.from_arrays(offsets, np.concatenate(hashes).view(np.int64))

    node_shingles = checkpoint_and_release_shuffles(
        crowded_nodes.select(
            "node", "size", explode(hash_shingles("text")).alias("shingle")
        )
    )
    shared_shingles = checkpoint_and_release_shuffles(
        node_shingles.groupBy("shingle").count().filter(col("count") > 1)
    )
    frequency_desc_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    suffix_length = col("left")
    return checkpoint_and_release_shuffles(
        salted_join(node_shingles, shared_shingles, "shingle", col("node"), "count")
        .withColumn("left", row_number().over(frequency_desc_window).cast("long"))
        .filter(config.links(suffix_length, col("size"), suffix_length))
    )


def _verify(pairs: DataFrame, nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the candidate pairs whose unhashed shingle sets meet the Jaccard threshold."""

    @arrow_udf("shared long, union long")
    def compute_overlap(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        counts = []
        for left_text, right_text in zip(left_texts, right_texts):
            left = config.shingles(left_text.as_py())
            right = config.shingles(right_text.as_py())
            intersection_size = len(left & right)
            counts.append(
                (intersection_size, len(left) + len(right) - intersection_size)
            )
        return pa.array(counts, pa.struct({"shared": pa.int64(), "union": pa.int64()}))

    def select_node_texts(*names: str) -> DataFrame:
        return nodes.select("node", "identity.doc_id", col("text").cast("binary")).toDF(
            *names
        )

    pairs = (
        pairs.toDF("a", "b")
        .filter("a != b")
        .select(least("a", "b"), greatest("a", "b"))
    )
    pairs = checkpoint_and_release_shuffles(pairs.toDF("source", "target").distinct())
    pairs = salted_join(
        pairs, select_node_texts("source", "doc_id", "text"), "source", col("target")
    )
    pairs = salted_join(
        pairs, select_node_texts("target", "other_id", "other"), "target", col("source")
    )
    id_cols = ("source", "target", "doc_id", "other_id")
    intersection_size = col("overlap.shared")
    union_size = col("overlap.union")
    return (
        checkpoint_and_release_shuffles(
            pairs.select(*id_cols, compute_overlap("text", "other").alias("overlap"))
        )
        .filter(100 * intersection_size >= config.percent * union_size)
        .select(*id_cols, (intersection_size / union_size).alias("jaccard"))
    )


def _members(profiles: DataFrame, nodes: DataFrame, components: DataFrame) -> DataFrame:
    labelled = _with_component(nodes.select("node", "digest", "identity"), components)
    groups = labelled.groupBy("component")
    leaders = checkpoint_and_release_shuffles(
        groups.agg(F.min("identity").alias("leader"), count("*").alias("sets"))
    )
    nodes_with_leader = salted_join(labelled, leaders, "component", col("node"), "sets")
    leader_by_digest = nodes_with_leader.select("digest", "leader")
    return salted_join(
        profiles, leader_by_digest, "digest", col("owner"), how="left"
    ).selectExpr(
        "identity", "size AS n_shingles", "coalesce(leader, identity) AS leader"
    )
