"""Parse the top-level members of JSON lines with an unknown schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    get,
    length,
    lit,
    map_keys,
    map_values,
    regexp_extract,
    regexp_extract_all,
    reverse,
    rlike,
    size,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Matches consecutive members of a valid object until a nested value. Captures non-string values.
_FLAT_MEMBER_PATTERN = (
    rf"\G\s*+[{{,]\s*+{_STRING_PATTERN}\s*+:\s*+(?:{_STRING_PATTERN}|([\w.+-]++))"
)
_TOKEN_PATTERN = rf'{_STRING_PATTERN}|[{{}}\[\],]|[^"{{}}\[\],]++'
_NON_STRING_VALUE_PATTERN = rf'(?s)\A\s*+{_STRING_PATTERN}\s*+:\s*+([^"](?:.*\S)?)?'


def parse_json_members(df: DataFrame, line_col: str) -> DataFrame:
    """Add each line's `keys` in reverse order, plus the value columns used by `JsonMember`.

    `keys` is null unless the line is exactly one JSON object.

    `from_json` alone is not sufficient. It ignores trailing content after the first object, so the
    line is parsed inside an array that must end with a sentinel. It also normalizes numbers (`2.50`
    becomes `2.5`), so values are extracted from the raw line.
    """
    sentinel = xxhash64(line_col).cast("string")
    wrapped = concat(
        lit('{"items":['), col(line_col), lit(',{"end":"'), sentinel, lit('"}]}')
    )
    parsed = from_json(
        wrapped, "items array<map<string,string>>, error string", _STRICT_JSON_OPTIONS
    )
    items = col("_parsed.items")
    is_single_object = (
        col("_parsed.error").isNull()
        & (size(items) == 2)
        & (get(items, 1)["end"] == sentinel)
    )
    return (
        df.withColumn("_parsed", parsed)
        .withColumn("_members", when(is_single_object, get(items, 0)))
        .withColumn("_flat", regexp_extract_all(line_col, lit(_FLAT_MEMBER_PATTERN), 1))
        .select(
            *df.columns,
            reverse(map_keys("_members")).alias("keys"),
            map_values("_members").alias("_decoded"),
            when(
                size("_flat") < size("_members"),
                _extract_values_with_nesting(col(line_col)),
            )
            .otherwise(col("_flat"))
            .alias("_written"),
        )
    )


class JsonMember:
    """Accessor for one key in `parse_json_members` output. Duplicate keys use the last value."""

    def __init__(self, key: Column | str):
        index = (size("keys") - array_position("keys", key)).cast("int")
        self._decoded = get("_decoded", index)
        self._written = get("_written", index)

    def text(self) -> Column:
        """Return the decoded string, or raw JSON for other types; null if missing or JSON null."""
        return when(~self._written.isin("", "null"), self._written).otherwise(
            self._decoded
        )

    def integer(self) -> Column:
        """Return the value if it is a JSON integer that fits in 64 bits, otherwise null."""
        return when(self._written.rlike(r"^-?\d+$"), self._written.try_cast("bigint"))

    def json_type(self) -> Column:
        """Infer the value's JSON type from its raw text."""
        raw_value = coalesce(self._written, lit("null"))
        return (
            when(raw_value == "null", "null")
            .when(raw_value.isin("true", "false"), "boolean")
            .when(raw_value.startswith("{"), "object")
            .when(raw_value.startswith("["), "array")
            .when(raw_value.rlike(r"^-?\d"), "number")
            .otherwise("string")
        )


def is_blank(line: Column | str) -> Column:
    """Return whether a line is empty or contains only spaces and tabs."""
    return rlike(line, lit(r"\A[ \t]*+\z"))


def _extract_values_with_nesting(line: Column) -> Column:
    """Extract values like `_FLAT_MEMBER_PATTERN`, tracking bracket depth to handle nesting."""

    def scan_token(state: Column, token: Column) -> Column:
        depth = state["depth"]
        offset = state["offset"] + length(token)
        new_depth = (
            depth + token.isin("{", "[").cast("int") - token.isin("}", "]").cast("int")
        )
        is_boundary = (depth + new_depth == 1) | ((depth == 1) & (token == ","))
        boundaries = when(is_boundary, array_append(state["cuts"], offset)).otherwise(
            state["cuts"]
        )
        return struct(
            new_depth.alias("depth"), offset.alias("offset"), boundaries.alias("cuts")
        )

    def extract_value(start: Column, end: Column) -> Column:
        return regexp_extract(
            substr(line, start + 1, end - start - 1), _NON_STRING_VALUE_PATTERN, 1
        )

    initial_state = expr(
        "CAST((0, 0, array()) AS struct<depth: int, offset: int, cuts: array<int>>)"
    )
    return aggregate(
        regexp_extract_all(line, lit(_TOKEN_PATTERN), 0),
        initial_state,
        scan_token,
        lambda acc: zip_with(
            acc.cuts, F.slice(acc.cuts, 2, size(acc.cuts)), extract_value
        ),
    )
