import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.quality_rules import (
    QualityRules,
    jensen_shannon_distance,
    fit_language_profiles,
)
from tallyhouse.llm.shuffles import checkpoint_and_release_shuffles
from tests.llm.corpus import (
    junk,
    make_numbered_docs,
    make_edge_case_rows,
    prose,
    table,
    words,
)


def base_counts(text):
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    frequency = Counter(trigrams)
    repeated = {
        n + k
        for n, trigram in enumerate(trigrams)
        if frequency[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(tokens) < 50 or 2 * len(repeated) > len(tokens),
    }


def apply_quality_rules(docs):
    return (
        QualityRules()
        .apply(docs, fit_language_profiles(docs))
        .orderBy("doc_id")
        .collect()
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    parts = ["a", "b", "é#", "<😀>", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(400))) for _ in range(200)]
    texts += ["a a a", "a a a a", "x\n\nx\n \n \nx "]
    for row in apply_quality_rules(
        table(spark, make_edge_case_rows() + list(enumerate(texts)))
    ):
        expected = base_counts(row.text)
        assert {name: row[name] for name in expected} == expected
        assert row.kept is not None and not (row.kept and row.base_failed)


def test_jensen_shannon_distance_matches_definition(spark):
    pairs = [([1, 1], [5, 5]), ([1, 0], [0, 3]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    row = (
        spark.range(1)
        .select(*(jensen_shannon_distance(lit(p), lit(q)) for p, q in pairs))
        .first()
    )
    assert row[:3] == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))])
    assert row[3] is None


def test_rejects_junk_and_keeps_prose_of_at_least_fifty_words(spark):
    texts = [
        (junk if n % 5 == 0 else prose)(n, 150 if n % 5 == 0 else 50 + n)
        for n in range(300)
    ]
    rows = apply_quality_rules(
        make_numbered_docs(spark, [*texts, prose(1, 49), prose(1, 50)])
    )
    assert [row.kept for row in rows] == [n % 5 > 0 for n in range(300)] + [False, True]


@pytest.mark.parametrize(
    "spam", [[junk(3, 200)] * 50, [junk(3, 10_000)]], ids=["copies", "long"]
)
def test_dominant_text_does_not_skew_language_profile(spark, spam):
    rows = apply_quality_rules(
        make_numbered_docs(spark, [*(prose(seed, 200) for seed in range(100)), *spam])
    )
    assert [row.kept for row in rows] == [True] * 100 + [False] * len(spam)


def test_common_word_rule_applies_only_to_known_languages(spark):
    keywords = " ".join(word for word in prose(1, 600).split() if len(word) > 5)
    outliers = [(100, keywords, "en"), (101, keywords, "xx"), (102, keywords, None)]
    outliers.append((103, junk(0, 99), None))
    rows = apply_quality_rules(
        table(spark, [(n, prose(n, 200)) for n in range(40)] + outliers)
    )[40:]
    assert [row.kept for row in rows] == [False, True, True, False]
    assert [row.word_distance is None for row in rows] == [False, True, True, True]


@pytest.mark.parametrize("condition", ["kept", "NOT base_failed", "word_distance < 1"])
def test_output_columns_work_as_standalone_filters(spark, condition):
    docs = checkpoint_and_release_shuffles(
        make_numbered_docs(spark, [None, *(prose(seed, 200) for seed in range(12))])
    )
    output = QualityRules().apply(docs, fit_language_profiles(docs))
    assert output.filter(condition).select("doc_id").count() == 12
