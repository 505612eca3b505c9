import random

import pytest

from tallyhouse.llm.substrings import _find_repeated_anchors, remove_repeated_passages
from tests.llm.corpus import (
    make_numbered_docs,
    make_edge_case_rows,
    prose,
    table,
    words,
)


def brute_force(texts, window):
    seen, results = set(), []
    for tokens in map(words, texts):
        removed = set()
        for start in range(len(tokens) - window + 1):
            passage = tuple(tokens[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        kept_text = " ".join(
            word for position, word in enumerate(tokens) if position not in removed
        )
        results.append((len(tokens), sorted(removed), kept_text))
    return results


def run_deduplication(spark, texts, window):
    rows = (
        remove_repeated_passages(make_numbered_docs(spark, texts), window)
        .orderBy("doc_id")
        .collect()
    )
    removed_positions = [
        [position for span in row.duplicate_spans for position in range(*span)]
        for row in rows
    ]
    assert [row.n_removed for row in rows] == list(map(len, removed_positions))
    return [
        (row.n_words, removed, row.kept_text)
        for row, removed in zip(rows, removed_positions)
    ]


@pytest.mark.parametrize("window, letters", [(1, 40), (6, 3), (20, 2)])
def test_small_vocabulary_matches_brute_force(spark, window, letters):
    rng = random.Random(window)
    vocabulary = [f"w{number}" for number in range(letters)]
    texts = [
        " ".join(rng.choices(vocabulary, k=rng.randrange(150))) for _ in range(300)
    ]
    assert run_deduplication(spark, texts, window) == brute_force(texts, window)


def test_frequent_passage_is_deduplicated_across_blocks(spark_at_scale):
    texts = [
        f"{prose(n, n % 25)}\n{prose(-1, 30)} {prose(~n, 9)}" for n in range(2, 900)
    ]
    assert run_deduplication(spark_at_scale, texts, 20) == brute_force(texts, 20)


def test_detects_window_spanning_factor_boundary(spark):
    texts = ["a b c d", "c d e f", "a b c d e f g", "x a b c"]
    assert [kept_text for *_, kept_text in run_deduplication(spark, texts, 4)] == [
        "a b c d",
        "c d e f",
        "g",
        "x a b c",
    ]


def test_detects_overlapping_repeats_within_document(spark):
    assert run_deduplication(spark, ["a " * 20, "b " * 21], 20) == [
        (20, [], " ".join("a" * 20)),
        (21, list(range(1, 21)), "b"),
    ]


def test_identical_rows_are_left_intact_and_null_ids_sort_last(spark):
    rows = remove_repeated_passages(table(spark, make_edge_case_rows())).collect()
    assert [(row.doc_id, row.n_removed) for row in rows if row.n_removed] == [
        (None, 70)
    ]
    assert all(row.n_words == len(words(row.text)) for row in rows)
    assert {row.kept_text for row in rows if not row.n_words} == {""}


def test_corpus_is_shuffled_once(spark_at_scale, tmp_path):
    make_numbered_docs(spark_at_scale, [prose(1, 50)] * 3).write.parquet(
        path := str(tmp_path / "docs")
    )
    cleaned = remove_repeated_passages(
        spark_at_scale.read.parquet(path).select("doc_id", "text")
    )
    cleaned.collect()
    assert "ReusedExchange" in cleaned._jdf.queryExecution().executedPlan().toString()


def test_texts_sharing_doc_id_are_not_aggregated_into_one_row(spark_at_scale):
    texts = [f"{prose(seed, 40)} number{seed} {prose(999, 30)}" for seed in range(300)]
    docs = table(spark_at_scale, [(7, text) for text in texts])
    assert _find_repeated_anchors(docs, 20).count() == len(texts)
    removed_counts = sorted(
        row.n_removed for row in remove_repeated_passages(docs).collect()
    )
    assert removed_counts == [0] + [30] * (len(texts) - 1)
