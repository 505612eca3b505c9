import random
from itertools import combinations

import pytest

from tallyhouse.llm import jaccard
from tallyhouse.llm.jaccard import (
    drop_near_duplicates,
    jaccard_join,
    mark_near_duplicates,
)
from tallyhouse.llm.segments import SimilarityConfig
from tests.llm.corpus import (
    lowered,
    make_numbered_docs,
    make_edge_case_rows,
    prose,
    table,
    words,
)


def brute_force(texts, percent, width):
    shingle_sets = [
        (
            {
                tuple(tokens[start : start + width])
                for start in range(max(len(tokens) - width + 1, 1))
            }
            if tokens
            else set()
        )
        for tokens in map(words, map(lowered, texts))
    ]
    labels = list(range(len(shingle_sets)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= percent * len(left | right):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return list(zip(map(len, shingle_sets), labels))


def run_clustering(spark, texts, config=SimilarityConfig()):
    rows = (
        mark_near_duplicates(make_numbered_docs(spark, texts), config)
        .orderBy("doc_id")
        .collect()
    )
    return [(row.n_shingles, row.component_id) for row in rows]


@pytest.mark.parametrize("percent, width", [(80, 5), (55, 1), (90, 2)])
def test_edits_near_threshold_match_brute_force(spark, percent, width):
    rng, texts = random.Random(percent), []
    for seed in range(90):
        base = (
            prose(-1, 12) * (seed % 2) + " " + prose(seed, rng.randrange(140))
        ).split()
        for _ in range(4):
            n_edits = rng.randrange(2 + len(base) * (100 - percent) // (130 * width))
            for _ in range(n_edits):
                position = rng.randrange(len(base) + 1)
                base[position : position + rng.randrange(2)] = [
                    f"n{rng.random()}"
                ] * rng.randrange(2)
            texts.append(" ".join(base))
    rng.shuffle(texts)
    expected = brute_force(texts, percent, width)
    assert 80 < len({label for _, label in expected}) < 300
    assert run_clustering(spark, texts, SimilarityConfig(percent, width)) == expected


def test_many_variants_match_brute_force_without_comparing_all_pairs(
    spark, monkeypatch
):
    rng, texts, pair_counts = random.Random(1), [], []
    for doc_id in range(700):
        tokens = (texts[-1] if doc_id % 5 == 4 else prose(1, 120)).split()
        for _ in range(rng.randrange(7)):
            position = rng.randrange(len(tokens))
            tokens[position : position + 1] = rng.choice(
                [[], ["the"], [f"n{rng.random()}"]]
            )
        texts.append(" ".join(tokens))

    def verify_spy(pairs, *args, verify=jaccard._verify):
        pair_counts.append(pairs.distinct().count())
        return verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    assert run_clustering(spark, texts) == brute_force(texts, 80, 5)
    assert sum(pair_counts) < 10 * len(texts)


def test_small_vocabulary_matches_brute_force(spark_at_scale):
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuv"
    texts = [" ".join(rng.sample(letters, rng.randrange(13))) for _ in range(900)]
    assert run_clustering(
        spark_at_scale, texts, SimilarityConfig(80, 1)
    ) == brute_force(texts, 80, 1)


def test_threshold_is_inclusive_and_short_texts_must_be_equal(spark):
    w_words = [f"w{number}" for number in range(104)]
    v_words = [f"v{number}" for number in range(104)]
    texts = [" ".join(part) for part in (w_words, w_words[:84], v_words, v_words[:83])]
    texts += ["A b\tc", "a B c", "a b c d", "É", "é", "", None]
    assert run_clustering(spark, texts) == [
        *[(100, 0), (80, 0), (100, 2), (79, 3)],
        *[(1, 4), (1, 4), (1, 6), (1, 7), (1, 8), (0, 9), (0, 10)],
    ]


def test_large_cluster_needs_about_one_edge_per_member(spark):
    base = prose(1, 150).split()
    texts = [
        " ".join([*base[: n % 150], f"edit{n}", *base[n % 150 + 1 :]])
        for n in range(1200)
    ]
    joined = jaccard_join(make_numbered_docs(spark, texts + texts[:300]))
    assert {row.leader.doc_id for row in joined.members.collect()} == {0}
    assert 1199 <= joined.links.count() < 2400


def test_keeps_one_row_per_cluster(spark):
    deduped = drop_near_duplicates(table(spark, make_edge_case_rows())).collect()
    ids = sorted(row.doc_id for row in deduped if row.doc_id is not None)
    assert ids == [-7, 1, 2, 3, 4, 6, 6, 8, 2**62]
    assert {row.text for row in deduped if row.doc_id is None} == {None, prose(4, 60)}
