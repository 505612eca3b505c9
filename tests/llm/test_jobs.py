"""Tests for the reports and the pipeline on a sample corpus."""

import hashlib
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from tallyhouse import crosscheck
from tallyhouse.llm import jobs
from tallyhouse.llm.bpe import Tokenizer
from tallyhouse.llm.jaccard import mark_near_duplicates
from tallyhouse.llm.shuffles import checkpoint_and_release_shuffles
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    lowered,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
    words,
)


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.01"


def join_labels(report, data_dir):
    return report.join(
        report.sparkSession.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )


@pytest.mark.parametrize(
    "name", ["exact_copies", "repeated_passages", "near_duplicate_groups"]
)
def test_report_matches_reference_sql(spark, sample, name):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'"
        )
        expected = pa.table(connection.sql(crosscheck.build_reference_query(name)))
    assert_same_rows(getattr(jobs, name)(spark, sample), expected)


def test_held_out_labels_are_predicted_without_leakage(spark, sample, tmp_path):
    scores = jobs.quality_scores(spark, sample)
    rows = join_labels(scores, sample).filter("held_out").collect()
    assert sum(row.predicted == row.quality for row in rows) / len(rows) > 0.97
    flipped = when(jobs.is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels = spark.read.parquet(f"{sample}/labels.parquet").withColumn(
        "quality", flipped
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    jobs.read_documents(spark, sample).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(jobs.quality_scores(spark, str(tmp_path)), scores)


def test_quality_rules_agree_with_labels(spark, sample):
    rows = (
        join_labels(jobs.quality_verdicts(spark, sample), sample)
        .filter("NOT base_failed")
        .collect()
    )
    confusion_matrix = Counter((row.quality, row.kept) for row in rows)
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_reports_include_token_and_secret_digests(spark, tmp_path):
    # The token is a dummy value.
    table(spark, [(1, "Hello world"), (2, "é token=abcdef"), (3, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def sha256(data):
        return hashlib.sha256(data).hexdigest()

    plain_row, _, null_row = sorted(
        jobs.token_round_trip(spark, str(tmp_path)).collect()
    )
    packed_ids = b"".join(token.to_bytes(4, "little") for token in (15496, 995))
    assert plain_row == (1, 2, sha256(packed_ids), sha256(b"Hello world"))
    assert null_row == (3, 0, sha256(b""), sha256(b""))
    _, secret_row, null_row = sorted(
        jobs.secret_findings(spark, str(tmp_path)).collect()
    )
    assert secret_row == (2, 1, 0, 0, sha256(b"assign:2:14"), "assign:2:14")
    assert null_row == (3, 0, 0, 0, sha256(b""), "")
    sizes = [
        row[:3] for row in sorted(jobs.shard_assignment(spark, str(tmp_path)).collect())
    ]
    assert [size for _, size, _ in sizes] == [12, 16, 1] and sizes[2][2] == 0


def test_every_stage_takes_effect(spark, sample):
    stage_dfs = [jobs.read_documents(spark, sample)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            checkpoint_and_release_shuffles(stage(spark, stage_dfs[-1], sample))
        )
    assert all(docs.dtypes == stage_dfs[0].dtypes for docs in stage_dfs[:-1])
    raw, filtered, exact_deduped, near_deduped, mixed, encoded = (
        docs.collect() for docs in stage_dfs
    )
    assert set(raw) > set(filtered) > set(exact_deduped) > set(near_deduped)
    assert sorted(lowered(row.text) for row in exact_deduped) == sorted(
        {lowered(r.text) for r in filtered}
    )
    groups = mark_near_duplicates(stage_dfs[2]).collect()
    assert sorted(row.doc_id for row in near_deduped) == sorted(
        {row.component_id for row in groups}
    )
    before, after = (
        sum(len(words(row.text)) for row in rows) for rows in (near_deduped, mixed)
    )
    assert after == pytest.approx(1.5 * before, abs=10)
    assert all(row.n_chars == len(row.text) for row in mixed)
    decode = Tokenizer.load(jobs.VOCABULARY_FILE).decode
    decoded = sorted((row.doc_id, decode(row.token_ids).decode()) for row in encoded)
    assert decoded == sorted((row.doc_id, row.text) for row in mixed)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_stage_preserves_input_columns(spark, sample, name, stage, rows):
    docs = with_conflicting_columns(table(spark, rows))
    docs = docs.withColumns(
        dict.fromkeys(["score", "predicted", "taken", "epoch"], lit("mine"))
    )
    output = stage(spark, docs, sample)
    assert output.dtypes == docs.dtypes
    assert {value for row in output.collect() for value in row[4:]} == (
        {"mine"} if rows else set()
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows()[:-1], []], ids=["odd", "empty"])
def test_tokenize_stage_encodes_every_row(spark, sample, rows):
    docs = with_conflicting_columns(table(spark, rows)).withColumn(
        "n_tokens", lit("mine")
    )
    encoded = corpus_pipeline.tokenize(spark, docs, sample).collect()
    actual = Counter((row.doc_id, row.n_tokens > 0) for row in encoded)
    assert actual == Counter((doc_id, bool(text)) for doc_id, text, *_ in rows)
