import hashlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm.exact_dedup import (
    Snapshot,
    drop_exact_duplicates,
    mark_copies,
    filter_new_documents,
)
from tallyhouse.llm.fuse_filter import FuseFilter
from tests.llm.corpus import lowered, make_numbered_docs, make_edge_case_rows, table


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(
        2**64, size=size + 100_000, dtype=np.uint64
    )
    fuse_filter = FuseFilter.build(np.concatenate([keys[:size], keys[: size // 2]]))
    assert fuse_filter.may_contain(keys[:size]).all()
    assert fuse_filter.may_contain(keys[size:]).mean() < 0.006
    assert len(fuse_filter.cells) < 1.2 * size + 100


@pytest.mark.parametrize("batches", [1, 3])
def test_deduplication_matches_brute_force(spark_at_scale, batches):
    rows = make_edge_case_rows() + [
        (n, "Hot" if n % 3 else f"Text {n % 50}") for n in range(100, 1000)
    ]
    rows += [(20, "É"), (21, "é"), (22, "hot"), (23, "hot ")]
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(lowered(text), []).append(doc_id)
    docs = table(spark_at_scale, rows)
    marked = mark_copies(docs, batches).collect()
    assert len(marked) == len(rows)
    for row in marked:
        ids = groups[lowered(row.text)]
        assert row.keep_id == max((n for n in ids if n is not None), default=None)
        assert row.group_size == len(ids)
        assert row.text_sha256 == hashlib.sha256(lowered(row.text).encode()).hexdigest()
    deduped = [row for row in marked if row.kept]
    assert sorted(lowered(row.text) for row in deduped) == sorted(groups)
    assert all(row.doc_id == row.keep_id for row in deduped)
    assert Counter(
        map(tuple, drop_exact_duplicates(docs, batches).collect())
    ) == Counter(r[:4] for r in deduped)


@pytest.fixture
def old_and_new(spark_at_scale, tmp_path):
    def create_snapshot(name, numbers):
        texts = [
            f"{'Text' if name == 'old' else 'TEXT'} {number}" for number in numbers
        ]
        Snapshot.seal(make_numbered_docs(spark_at_scale, texts), str(tmp_path / name))
        return Snapshot.open(spark_at_scale, str(tmp_path / name))

    return create_snapshot("old", range(1000)), create_snapshot(
        "new", [*range(990, 3000), 2999]
    )


def test_new_batch_is_prefiltered_and_stored_texts_are_not_shuffled(old_and_new):
    old, new = old_and_new
    assert 10 <= old.screen(new.entries).count() < 40
    new_rows = filter_new_documents(new, [old]).collect()
    assert sorted(row.text for row in new_rows) == [
        f"TEXT {n}" for n in range(1000, 3000)
    ]
    plan = old.shared_with(new)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Bucketed: true") == 2
    assert plan.count("Exchange hashpartitioning(digest") == 1


def test_hash_collisions_are_not_duplicates(old_and_new):
    old, new = old_and_new
    colliding_entries = old.entries.withColumn(
        "best", col("best").withField("text", lit("other"))
    )
    assert replace(old, entries=colliding_entries).shared_with(new).count() == 0
