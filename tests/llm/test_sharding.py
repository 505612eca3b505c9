from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import make_edge_case_rows, table


def test_shard_sizes_follow_weights_and_resharding_moves_few_records(spark):
    layouts = [{0: 1, 1: 2, 5: 5}, {0: 1, 1: 2, 5: 5, 9: 2}, {0: 1, 5: 5}]
    rows = (
        spark.range(40_000)
        .select(*(shard_for_key(col("id"), w) for w in layouts))
        .collect()
    )
    shard_sizes = Counter(row[0] for row in rows)
    assert [shard_sizes[n] / 5000 for n in (0, 1, 5)] == pytest.approx(
        [1, 2, 5], rel=0.05
    )
    moved = [after_add for before, after_add, _ in rows if after_add != before]
    assert set(moved) == {9} and len(moved) == pytest.approx(8000, rel=0.05)
    assert {before for before, _, after_remove in rows if after_remove != before} == {1}


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    rows = make_edge_case_rows() + [
        (n if n % 3 else 7, f"text {n}") for n in range(500)
    ]
    other_spark = spark.newSession()
    other_spark.conf.set("spark.sql.shuffle.partitions", 3)
    assigned, reassigned = (
        assign_shards(table(session, rows), uniform_shard_weights(4)).collect()
        for session in (spark, other_spark)
    )
    assert Counter(assigned) == Counter(reassigned)
    for shard in range(4):
        slots = sorted(row.slot for row in assigned if row.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({row.shard for row in assigned if row.doc_id is None}) == 1


def test_write_shards_respects_rows_per_file(spark, tmp_path):
    assigned = assign_shards(
        table(spark, [(n, "text") for n in range(200)]), uniform_shard_weights(2)
    )
    write_shards(assigned, str(tmp_path / "shards"), rows_per_file=30)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(written.select(assigned.columns).collect()) == sorted(
        assigned.collect()
    )
    file_row_counts = written.groupBy(col("_metadata.file_path")).count()
    assert file_row_counts.agg(F.max("count")).first()[0] == 30


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: -1}])
def test_weights_must_be_positive(spark, weights):
    with pytest.raises(ValueError):
        shard_for_key(col("id"), weights)
