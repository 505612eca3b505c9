"""Tests for the invariants that all operators must satisfy on edge-case input."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import jobs
from tallyhouse.llm.bpe import Tokenizer, decode_documents, encode_documents
from tallyhouse.llm.classifier import score_documents, train_classifier
from tallyhouse.llm.exact_dedup import mark_copies
from tallyhouse.llm.jaccard import mark_near_duplicates
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.quality_rules import QualityRules, fit_language_profiles
from tallyhouse.llm.secret_scan import SecretScanner
from tallyhouse.llm.sharding import assign_shards, uniform_shard_weights
from tallyhouse.llm.substrings import remove_repeated_passages
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)


def classify(docs):
    labels = docs.select("doc_id", (col("doc_id") % 2).alias("quality"))
    return score_documents(docs, train_classifier(docs, labels))


def round_trip(docs):
    tokenizer = Tokenizer.load(jobs.VOCABULARY_FILE)
    return decode_documents(encode_documents(docs, tokenizer), tokenizer)


# Each operator is keyed by one of the columns that it adds.
OPERATORS = {
    "license": lambda docs: scan_licenses(docs.withColumn("path", col("source"))),
    "n_removed": remove_repeated_passages,
    "slot": lambda docs: assign_shards(docs, uniform_shard_weights(3)),
    "score": classify,
    "token_ids": round_trip,
    "secrets": SecretScanner().scan,
    "size": jobs.standard_mix,
    "component_id": mark_near_duplicates,
    "n_words": lambda docs: QualityRules().apply(
        docs, fit_language_profiles(docs, min_documents=2)
    ),
    "kept": mark_copies,
}


@pytest.mark.parametrize("result", OPERATORS)
def test_preserves_all_rows_and_passthrough_columns(spark, result):
    docs = with_conflicting_columns(table(spark, make_edge_case_rows())).withColumn(
        result, lit("mine")
    )
    rows = OPERATORS[result](docs).collect()
    assert Counter(row[:4] for row in rows) == Counter(make_edge_case_rows())
    assert {
        row[name] for row in rows for name in CONFLICTING_COLUMNS if name != result
    } == {"mine"}
    assert all(row[result] != "mine" for row in rows)


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_empty_result(spark, result):
    output = OPERATORS[result](table(spark, []))
    assert result in output.columns
    assert output.collect() == []
