import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col

from tallyhouse.functions.dates import date_key, utc_day, utc_month, utc_week
from tallyhouse.functions.parsing import (
    parse_amount,
    parse_number,
    parse_time,
    extract_field_from_malformed_json,
)
from tests.rows import create_df, values


def parse_texts(spark, parser, texts) -> dict:
    df = create_df(spark, "text string", [(text,) for text in texts])
    return dict(values(df.withColumn("result", parser(col("text")))))


def utc(*parts) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def test_parses_valid_amounts(spark):
    expected = {
        "7,25": "7.25",
        "-5": "-5.00",
        "+.5": "0.50",
        "3.": "3.00",
        " \t8\r\n": "8.00",
        "0.004": "0.00",
        "0.005": "0.01",
        "1E3": "1000.00",
        "25e-1": "2.50",
        "1e-99999999": "0.00",
        "9999999999.994": "9999999999.99",
        "0" * 60 + "1." + "4" * 60: "1.44",
    }
    assert parse_texts(spark, parse_amount, expected) == {
        k: Decimal(v) for k, v in expected.items()
    }


def test_invalid_amounts_are_null(spark):
    texts = [
        None,
        "",
        ".",
        "NaN",
        "Infinity",
        "1,234.56",
        "1 234",
        "5 EUR",
        "5d",
        "0x10",
        "١٢",
    ]
    texts += [
        "9999999999.995",
        "1e10",
        "1e2147483647",
        "1e",
        "\N{NO-BREAK SPACE}5",
        "5\x00",
    ]
    assert parse_texts(spark, parse_amount, texts) == dict.fromkeys(texts)


def test_amount_rounding_matches_decimal_half_up(spark):
    randrange = random.Random(1).randrange
    texts = {
        f"{randrange(-10**6, 10**6)}.{randrange(1000):03}e{randrange(-4, 4)}"
        for _ in range(500)
    }
    expected = {
        text: Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) for text in texts
    }
    assert parse_texts(spark, parse_amount, texts) == expected


def test_numbers_are_unrounded_and_finite(spark):
    expected = {
        " 0.004 ": 0.004,
        "-1e30": -1e30,
        "1e999": None,
        "NaN": None,
        "1,5": None,
        "2f": None,
    }
    assert parse_texts(spark, parse_number, expected) == expected


def test_valid_timestamps_default_to_utc(spark):
    expected = {
        "2025-12-01": utc(2025, 12, 1),
        " 2024-02-29 23:59:59\n": utc(2024, 2, 29, 23, 59, 59),
        "2025-12-01T09:30:00.5Z": utc(2025, 12, 1, 9, 30, 0, 500_000),
        "2025-12-01T09:30:00.123456999": utc(2025, 12, 1, 9, 30, 0, 123_456),
        "2025-12-01T00:30:00+05:45": utc(2025, 11, 30, 18, 45),
        "2025-12-31 23:00:00-01:00 ": utc(2026, 1, 1),
    }
    assert parse_texts(spark, parse_time, expected) == expected


def test_partial_or_invalid_timestamps_are_null(spark):
    texts = [
        None,
        "",
        "2025",
        "2025-12",
        "10:00:00",
        "2025-1-1",
        "2025-11-31",
        "0000-01-01",
    ]
    texts += [
        "2025-12-01T24:00:00",
        "2025-12-01T09:30",
        "2025-12-01Z",
        "2025-12-01 09:30:00 CET",
    ]
    texts += ["today", "now"]
    assert parse_texts(spark, parse_time, texts) == dict.fromkeys(texts)


def test_calendar_periods_use_utc(spark):
    timestamps = [
        utc(1969, 12, 31, 23, 59, 59, 999_999),
        utc(2025, 11, 30, 23, 59),
        utc(2025, 12, 1),
    ]
    df = create_df(spark, "time timestamp", [(ts,) for ts in timestamps])
    periods = df.select(date_key(utc_day("time")), utc_week("time"), utc_month("time"))
    assert values(periods.toDF("day", "week", "month")) == [
        (19691231, date(1969, 12, 29), date(1969, 12, 1)),
        (20251130, date(2025, 11, 24), date(2025, 11, 1)),
        (20251201, date(2025, 12, 1), date(2025, 12, 1)),
    ]


def test_extracts_only_complete_ids_from_malformed_json(spark):
    # Synthetic test data, intentionally malformed.
    expected = {
        '{"id" : "a", "id": "b': "a",
        '{"id": "cut': None,
        '{"my_id": "x", "id":""': "",
    }
    assert (
        parse_texts(
            spark, lambda text: extract_field_from_malformed_json(text, "id"), expected
        )
        == expected
    )
