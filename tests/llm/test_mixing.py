from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from tallyhouse.llm.jobs import standard_mix
from tallyhouse.llm.mixing import apply_mix, plan_mix, weights_by_name
from tests.llm.corpus import make_edge_case_rows, table, words


def make_corpus(spark, **word_counts):
    """Build a corpus of ten-word documents with the given word count per source."""
    sources = [
        name for name, n_words in word_counts.items() for _ in range(n_words // 10)
    ]
    text = "one two\nthree  four five six seven eight nine ten"
    rows = [
        (n, text, "en", None if name == "none" else name)
        for n, name in enumerate(sources)
    ]
    return table(spark, rows)


def sum_per_source(rows, column):
    totals = Counter()
    for row in rows:
        totals[row.source] += row[column]
    return totals


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(either_spark):
    # Z, a, b and null split 4500 words by weights 3, 1, 2, 3. Z is capped immediately, b only after redistribution.
    rows = standard_mix(
        make_corpus(either_spark, a=1000, Z=100, b=600, none=1300)
    ).collect()
    targets = {row.source: row.target for row in rows}
    assert targets == pytest.approx({"Z": 200, "a": 775, "b": 1200, None: 2325})
    assert sum_per_source(rows, "taken") == {"Z": 200, "a": 775, "b": 1200, None: 2325}
    assert Counter(row.taken for row in rows if row.source == "a") == {
        10: 77,
        5: 1,
        0: 22,
    }
    assert Counter(row.taken for row in rows if row.source is None) == {
        20: 102,
        15: 1,
        10: 27,
    }


def test_allocation_matches_sequential_sorted_scan(spark):
    docs = [(n, "w " * (n % 17), "en", "hot" if n % 9 else "rare") for n in range(600)]
    plan = plan_mix(
        table(spark, docs), weights_by_name({"hot": 3, "rare": 2}), 0.7, seed=5
    )
    rows = plan.orderBy(xxhash64(lit(5), "doc_id", "text")).collect()
    for source in ("hot", "rare"):
        source_rows = [row for row in rows if row.source == source]
        remaining, allocated = round(source_rows[0].target), Counter()
        while remaining:
            for row in source_rows:
                allocated[row.doc_id] += min(row.size, remaining)
                remaining -= min(row.size, remaining)
        assert [row.taken for row in source_rows] == [
            allocated[row.doc_id] for row in source_rows
        ]


def test_applied_mix_matches_budget_exactly(spark):
    plan = plan_mix(
        make_corpus(spark, a=20, b=50, c=30), weights_by_name({"a": 1}), 0.44
    )
    rows = apply_mix(plan).collect()
    assert sorted((row.epoch, len(words(row.text))) for row in rows) == [
        *[(0, 10), (0, 10), (1, 10), (1, 10)],
        (2, 4),
    ]
    assert {row.source for row in rows} == {"a"}
    assert "one two\nthree  four" in [row.text for row in rows]


def test_oversized_budget_is_capped_at_max_epochs(spark):
    plan = plan_mix(
        make_corpus(spark, a=20, b=50), weights_by_name({}, 1), 9.0, max_epochs=3
    )
    assert {row.taken for row in plan.collect()} == {30}


def test_edge_case_rows_meet_source_targets(spark):
    rows = standard_mix(
        table(spark, [*make_edge_case_rows(), (30, "", "en", "void")])
    ).collect()
    allocated = sum_per_source(rows, "taken")
    sizes = sum_per_source(rows, "size")
    for row in rows:
        assert row.size == len(words(row.text)) and 0 <= row.taken <= 2 * row.size
        assert row.source_size == sizes[row.source]
        assert abs(allocated[row.source] - row.target) <= 0.5
