import random

import pytest

from tallyhouse.operators.asof import asof_join
from tallyhouse.operators.joins import flag_known, lookup
from tallyhouse.operators.skew import find_hot_keys
from tests.rows import create_df, values

KEYS = (
    ["hot"] * 40 + ["hot and absent"] * 30 + [None] * 20 + ["rare", "rare and absent"]
)
LABELS = {"hot": "H", None: "N", "rare": "R", "unused": "U"}


@pytest.fixture
def sides(either_spark):
    df = create_df(either_spark, "id int, key string", enumerate(KEYS))
    return df, create_df(either_spark, "key string, label string", LABELS.items())


def test_lookup_preserves_rows_and_is_null_safe(sides):
    actual = values(lookup(*sides, ["key"]), "id", "label")
    assert actual == [(row_id, LABELS.get(key)) for row_id, key in enumerate(KEYS)]


@pytest.mark.parametrize(("how", "listed"), [("left_semi", True), ("left_anti", False)])
def test_lookup_supports_semi_and_anti_joins(sides, how, listed):
    expected = [row_id for row_id, key in enumerate(KEYS) if (key in LABELS) == listed]
    assert values(lookup(*sides, ["key"], how), "id") == expected


def test_flag_known_never_matches_nulls_or_fans_out_on_duplicates(sides):
    df, lookup_df = sides
    actual = values(
        flag_known(df, lookup_df.union(lookup_df), "key", "known"), "id", "known"
    )
    assert actual == [
        (row_id, key in ("hot", "rare")) for row_id, key in enumerate(KEYS)
    ]


def test_find_hot_keys_detects_high_frequency_keys(spark_at_scale):
    df = create_df(spark_at_scale, "id int, key string", enumerate(KEYS))
    hot_df = df.filter(find_hot_keys(df, ["key"]).matches())
    assert set(values(hot_df, "key")) == {"hot", "hot and absent", None}
    assert find_hot_keys(df, ["id"]) is None


def test_asof_join_matches_brute_force(either_spark):
    rng = random.Random(4)

    def generate_rows(count):
        keys = ["hot"] * 20 + [f"k{i}" for i in range(20)]
        return [
            (row_id, rng.choice(keys), rng.randrange(60)) for row_id in range(count)
        ]

    events = generate_rows(300)
    states = generate_rows(40)
    joined_df = asof_join(
        create_df(either_spark, "id int, key string, time int", events),
        create_df(either_spark, "state int, key string, time int", states),
        ["key"],
        "time",
    )

    def get_state_as_of(key, time):
        return max(
            ((t, s) for s, k, t in states if k == key and t <= time), default=(0, None)
        )[1]

    assert values(joined_df, "id", "state") == [
        (row_id, get_state_as_of(key, time)) for row_id, key, time in events
    ]
