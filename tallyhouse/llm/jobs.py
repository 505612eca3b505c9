"""Ready-to-run reports over an exported corpus, each `f(spark, data_dir) -> DataFrame`.

`data_dir` holds the Parquet tables `documents` (doc_id, text, lang, source, n_chars) and `labels`
(doc_id, quality). Every report has one row per document. Large outputs are hashed so that two runs
can be compared cheaply.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tallyhouse.llm.bpe import Tokenizer, encode_documents, to_numpy_views
from tallyhouse.llm.classifier import score_documents, train_classifier
from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.exact_dedup import mark_copies
from tallyhouse.llm.jaccard import mark_near_duplicates
from tallyhouse.llm.mixing import plan_mix, round_robin_weights
from tallyhouse.llm.quality_rules import QualityRules, fit_language_profiles
from tallyhouse.llm.secret_scan import SECRET_PATTERNS, SecretScanner
from tallyhouse.llm.sharding import assign_shards, uniform_shard_weights, shard_for_key
from tallyhouse.llm.substrings import remove_repeated_passages
from tallyhouse.llm.trees import BoostedTrees

NUM_SHARDS = 16
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full `documents` table."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def is_held_out() -> Column:
    """Return a predicate selecting the third of the documents held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def quality_model(spark: SparkSession, data_dir: str) -> BoostedTrees:
    """Train the quality classifier on the labels that are not held out."""
    train_labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        ~is_held_out()
    )
    return train_classifier(read_documents(spark, data_dir), train_labels)


def standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 1.5x the corpus size, with at most 2 epochs and round-robin weights 3, 1, 2."""
    return plan_mix(
        docs, round_robin_weights([3, 1, 2]), budget_share=1.5, max_epochs=2
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in previously seen 20-word sequences, and hash the remaining text."""
    cleaned = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, and report its shard if one more shard were added."""
    doc_stats = read_documents(spark, data_dir).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = shard_for_key(
        col("doc_id"), uniform_shard_weights(NUM_SHARDS + 1)
    )
    return assign_shards(doc_stats, uniform_shard_weights(NUM_SHARDS)).withColumn(
        "grown_shard", shard_after_resize
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the classifier, and flag those held out from training."""
    scored = score_documents(
        read_documents(spark, data_dir), quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text, and hash both the token ids and the decoded bytes."""
    tokenizer = Tokenizer.load(VOCABULARY_FILE)

    @arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def compute_digests(token_id_lists: pa.Array) -> pa.Array:
        fields = {
            "n_tokens": pa.int64(),
            "ids_sha256": pa.string(),
            "decoded_sha256": pa.string(),
        }
        rows = [
            (
                len(ids),
                _sha256(ids.astype("<u4").tobytes()),
                _sha256(tokenizer.decode(ids)),
            )
            for ids in to_numpy_views(token_id_lists)
        ]
        return pa.array(rows, pa.struct(fields))

    encoded = encode_documents(read_documents(spark, data_dir), tokenizer)
    return encoded.withColumn("digests", compute_digests("token_ids")).select(
        "doc_id", "digests.*"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the secrets matching each known pattern, and list them with the high-entropy spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    known_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return (
        SecretScanner()
        .scan(read_documents(spark, data_dir))
        .select(
            "doc_id",
            *(
                size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
                for kind in known_kinds
            ),
            sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
            format_spans(col("secrets")).alias("spans"),
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix."""
    mix_plan = standard_mix(read_documents(spark, data_dir))
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 80% Jaccard similarity of 5-word shingles."""
    marked = mark_near_duplicates(read_documents(spark, data_dir))
    return marked.select("doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to each document, using per-language profiles fit on the corpus."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return (
        QualityRules()
        .apply(docs, fit_language_profiles(docs))
        .select(
            "doc_id",
            *count_cols,
            "base_failed",
            "kept",
            "character_distance",
            "word_distance",
        )
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, for each document, which of its exact duplicates is kept."""
    marked = mark_copies(read_documents(spark, data_dir).select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
