"""Parse amounts, timestamps and ids from raw text. Invalid input returns null and never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    get,
    lit,
    regexp_extract_all,
    replace,
    when,
)

AMOUNT_TYPE = "decimal(12,2)"

_WHITESPACE = " \t\n\x0b\f\r"
_DECIMAL_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
_EXPONENT_PATTERN = r"[eE][+-]?\d++"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d++)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^\s*+{pattern}\s*+\z")


def parse_number(text: Column) -> Column:
    """Parse a signed decimal number with an optional exponent as a finite double."""
    number = when(
        _matches_pattern(text, f"{_DECIMAL_PATTERN}(?:{_EXPONENT_PATTERN})?"),
        text.try_cast("double"),
    )
    return when(F.abs(number) < float("inf"), number)


def parse_amount(text: Column) -> Column:
    """Parse a monetary amount with a decimal point or comma, rounding half up to cents.

    Values in scientific notation are range-checked as doubles first, because Spark's decimal cast
    takes minutes on input like `1e-99999999` and fails the whole job on `1e2147483647`.
    """
    text = replace(text, lit(","), lit("."))
    magnitude = F.abs(text.try_cast("double"))
    bounded_text = when(magnitude < 1e-3, lit("0")).when(magnitude < 1e11, text)
    return (
        when(_matches_pattern(text, _DECIMAL_PATTERN), text)
        .when(
            _matches_pattern(text, _DECIMAL_PATTERN + _EXPONENT_PATTERN), bounded_text
        )
        .try_cast(AMOUNT_TYPE)
    )


def parse_time(text: Column) -> Column:
    """Parse an ISO date with an optional time and offset as a timestamp, defaulting to UTC.

    The format is validated first because Spark's cast accepts `2025` as a date and `10:00:00` as
    that time today, which would make results depend on the run date.
    """
    trimmed = btrim(text, lit(_WHITESPACE))
    return (
        when(
            _matches_pattern(text, _DATE_PATTERN + _TIME_PATTERN + _UTC_OFFSET_PATTERN),
            text,
        )
        .when(
            _matches_pattern(text, _DATE_PATTERN + _TIME_PATTERN),
            concat(trimmed, lit("Z")),
        )
        .when(_matches_pattern(text, _DATE_PATTERN), concat(trimmed, lit("T00:00:00Z")))
        .try_cast("timestamp")
    )


def extract_field_from_malformed_json(
    malformed_json: Column | str, field: str
) -> Column:
    """Extract the first complete quoted value of `field` from invalid JSON, without unescaping."""
    return get(
        regexp_extract_all(malformed_json, lit(f'"{field}" *: *"([^"]*+)"'), 1), 0
    )
