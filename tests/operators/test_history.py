import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from tallyhouse.operators.history import (
    END_COLUMN,
    START_COLUMN,
    ChangeLog,
    find_overlapping_periods,
)
from tests.rows import create_df, values

CHANGE_LOG = ChangeLog("key", "seq", ("city",), "op = 'D'")
SCHEMA = "key string, seq long, op string, city string, time long"

CASES = {
    "a move ends one version where the next starts": (
        [(1, "U", "x"), (5, "U", "y")],
        [(1, 5, "x"), (5, None, "y")],
    ),
    "a stale copy of the old record leaves no trace": (
        [(1, "U", "x"), (5, "U", "y"), (4, "U", "x")],
        [(1, 5, "x"), (5, None, "y")],
    ),
    "a closed key can reopen with the same record": (
        [(1, "U", "x"), (2, "D", "x"), (3, "D", "x"), (4, "U", "x")],
        [(1, 2, "x"), (4, None, "x")],
    ),
    "a late update does not undo a delete": (
        [(5, "D", "x"), (4, "U", "x")],
        [(4, 5, "x")],
    ),
    "a delete wins a tie": (
        [(1, "U", "x"), (2, "U", "y"), (2, "D", "y")],
        [(1, 2, "x")],
    ),
    "null equals null": ([(1, None, None), (2, "U", None)], [(1, None, None)]),
    "a change without a sequence number is skipped": ([(None, "U", "x")], []),
}


@pytest.fixture(scope="module")
def histories(spark):
    changes = [
        (name, *change, 0)
        for name, (case_changes, _) in CASES.items()
        for change in case_changes
    ]
    return values(
        CHANGE_LOG.history(create_df(spark, SCHEMA, changes)),
        "key",
        START_COLUMN,
        END_COLUMN,
        "city",
    )


@pytest.mark.parametrize("case", CASES)
def test_history(histories, case):
    assert [row[1:] for row in histories if row[0] == case] == CASES[case][1]


def test_unchanged_records_create_versions_when_collapse_is_disabled(spark):
    changes_df = create_df(
        spark, SCHEMA, [("a", 1, "U", "x", 0), ("a", 2, "U", "x", 0)]
    )
    history_df = replace(CHANGE_LOG, collapse_unchanged=False).history(changes_df)
    assert values(history_df, START_COLUMN, END_COLUMN) == [(1, 2), (2, None)]


def test_history_matches_sequential_cdc_replay(either_spark):
    rng = random.Random(5)
    keys = ["hot"] * 10 + list("abcdefghij")
    changes = [
        (rng.choice(keys), seq, rng.choice("UUUD"), rng.choice(["x", "y", None]), time)
        for seq, time in enumerate(n + rng.randrange(-20, 20) for n in range(300))
    ]
    expected = []
    open_versions = {}
    max_time_by_key = {}
    for key, seq, op, city, time in changes:
        previous = open_versions.get(key)
        if previous is None if op == "D" else previous and previous[2] == city:
            continue
        max_time_by_key[key] = max(time, max_time_by_key.get(key, time))
        if previous:
            expected.append((*open_versions.pop(key), seq, max_time_by_key[key]))
        if op != "D":
            open_versions[key] = (key, seq, city, max_time_by_key[key])
    expected += [(*version, None, None) for version in open_versions.values()]

    shuffled_changes = rng.sample(changes * 2, 2 * len(changes))
    history_df = CHANGE_LOG.history(
        create_df(either_spark, SCHEMA, shuffled_changes), col("time")
    )
    assert values(
        history_df, "key", START_COLUMN, "city", "valid_from", END_COLUMN, "valid_to"
    ) == sorted(expected)


def test_detects_overlapping_periods(spark):
    periods_by_key = {
        "touching": [(1, 2), (2, 2), (2, 2), (2, 5), (7, None)],
        "crossing": [(1, 4), (3, 6)],
        "nested": [(1, 9), (3, 4)],
        "twice open": [(1, None), (5, None)],
        "repeated": [(1, 2), (1, 2)],
        "backwards": [(3, 1)],
    }
    rows = [
        (key, *period) for key, periods in periods_by_key.items() for period in periods
    ]
    overlaps_df = find_overlapping_periods(
        create_df(spark, "key string, a int, b int", rows), "key", "a", "b"
    )
    assert values(overlaps_df, "key") == sorted(periods_by_key.keys() - {"touching"})
