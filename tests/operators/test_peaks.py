import random

from tallyhouse.functions.dates import SECOND
from tallyhouse.operators.peaks import find_peak_candidates, with_peak_count
from tests.rows import timestamp_at, create_df, values

PERIOD = 10


def generate_events(seed: int) -> list[tuple[int, str, int]]:
    rng = random.Random(seed)
    return [(row_id, rng.choice("aaabcd"), rng.randrange(400)) for row_id in range(400)]


def expected_peak_count(rows, key, second) -> int:
    event_seconds = [s for _, k, s in rows if k == key]
    window_starts = range(second - PERIOD, second + 1)
    return max(
        sum(start <= s <= start + PERIOD for s in event_seconds)
        for start in window_starts
    )


def create_events_df(spark, rows):
    timestamped_rows = [
        (row_id, key, timestamp_at(seconds=second)) for row_id, key, second in rows
    ]
    return create_df(spark, "id int, key string, time timestamp", timestamped_rows)


def test_peak_counts_match_brute_force(either_spark):
    rows = generate_events(6)
    peaks_df = with_peak_count(
        create_events_df(either_spark, rows), ["key"], "time", PERIOD * SECOND, "peak"
    )
    assert values(peaks_df, "id", "peak") == [
        (row_id, expected_peak_count(rows, key, s)) for row_id, key, s in rows
    ]


def test_peak_prefilter_prunes_rows_without_false_negatives(spark):
    rows = generate_events(7)
    candidate_ids = values(
        find_peak_candidates(
            create_events_df(spark, rows), ["key"], "time", PERIOD * SECOND, 9
        ),
        "id",
    )
    peak_ids = {
        row_id
        for row_id, key, second in rows
        if expected_peak_count(rows, key, second) >= 9
    }
    assert peak_ids and peak_ids <= set(candidate_ids)
    assert len(candidate_ids) < len(rows)
