import pytest
from pyspark.sql.functions import xxhash64

from tallyhouse.operators import sieve
from tallyhouse.operators.joins import flag_known
from tallyhouse.operators.sieve import KeyPrefilter, flag_known_with_prefilter
from tests.rows import create_df, values

SCHEMA = "key string, n int"
ROWS = [(f"k{i}", i) for i in range(200)]


def test_prefilter_separates_duplicate_keys_from_unique_keys(spark):
    df = create_df(spark, SCHEMA, [*ROWS, ("k0", -1), (None, -2), (None, -3)])
    prefilter = KeyPrefilter.of_repeats(df, ["key"])
    assert values(prefilter.caught(df), "n") == [-3, -2, -1, 0]
    assert values(prefilter.passed(df), "n") == list(range(1, 200))


def test_prefilter_matches_updated_inserted_and_deleted_rows(spark):
    before_df = create_df(spark, SCHEMA, ROWS)
    after_df = create_df(spark, SCHEMA, [("new", 0), ("k1", None), *ROWS[2:]])
    prefilter = KeyPrefilter.of_changes(before_df, after_df, ["key"])
    assert values(prefilter.caught(before_df), "key") == ["k0", "k1"]
    assert values(prefilter.caught(after_df), "key") == ["k1", "new"]


@pytest.mark.parametrize("all_collide", [False, True])
def test_flags_are_exact_regardless_of_hash_collisions(spark, monkeypatch, all_collide):
    if all_collide:
        monkeypatch.setattr(sieve, "fingerprint", lambda keys: xxhash64(*keys) * 0)
    df = create_df(spark, SCHEMA, [*ROWS, (None, -1)])
    lookup_df = create_df(
        spark, SCHEMA, [*ROWS[3:], *ROWS[9:], (None, 0), ("unused", 0)]
    )
    flagged_df = flag_known_with_prefilter(df, lookup_df, "key", "known")
    assert values(flagged_df) == values(flag_known(df, lookup_df, "key", "known"))
