"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage is a function `(spark, docs, sf_dir) -> DataFrame` applied to the previous stage's full
output. `sf_dir` is the directory containing the `documents` and `labels` tables. All stages except
the last preserve their input columns, regardless of name. Texts are processed in full, null text is
treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct

from tallyhouse.llm.bpe import Tokenizer, encode_documents
from tallyhouse.llm.classifier import score_documents
from tallyhouse.llm.exact_dedup import drop_exact_duplicates
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.jobs import (
    VOCABULARY_FILE,
    quality_model,
    read_documents,
    standard_mix,
)
from tallyhouse.llm.mixing import apply_mix
from tallyhouse.llm.shuffles import checkpoint_and_release_shuffles


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, based on their text alone."""
    scored = score_documents(
        _select_with_row_struct(docs, "text"), quality_model(spark, sf_dir)
    )
    return scored.filter(col("predicted") == 1).select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest id. Null ids rank lowest."""
    return drop_exact_duplicates(docs)


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each cluster of near duplicates, keeping one row with the smallest id.

    Null ids sort last. Texts with no words are never treated as near duplicates.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, drop or truncate documents to meet each source's budget. Copies keep their id.

    Null is treated as a separate source, duplicate rows count individually, and texts with no words
    are dropped.
    """
    rows = _select_with_row_struct(docs, "doc_id", "source", "text")
    # Clear the text inside the struct to avoid shuffling it twice.
    mixed = apply_mix(
        standard_mix(rows.withColumn("row", rows.row.withField("text", lit(""))))
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", length("text").cast("long"))
    return mixed.select(row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`, overwriting those columns if they exist."""
    encoded = encode_documents(docs, Tokenizer.load(VOCABULARY_FILE))
    return encoded.withColumn("n_tokens", size("token_ids").cast("long")).drop("text")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_copy),
    ("near_duplicates", keep_one_near_duplicate),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each stage's output to Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_and_release_shuffles(stage(spark, docs, sf_dir))
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus a `row` struct that protects the input row from being overwritten."""
    return docs.select(*columns, struct("*").alias("row"))
