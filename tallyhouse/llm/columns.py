"""Column expressions for documents, and helpers for adding columns to the caller's DataFrame."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode,
    inline,
    length,
    lit,
    lower,
    octet_length,
    replace,
    size,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. This is faster than regex extraction."""
    for whitespace_char in "\t\n\v\f\r":
        text = replace(text, lit(whitespace_char), lit(" "))
    return array_remove(split(text, " "), "")


def word_count(text: Column) -> Column:
    """Count the words in a text, as tokenized by `split_words`."""
    return size(split_words(text)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses the much faster built-in `lower`."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def document_join_key() -> Column:
    """Return `doc_id` as a join key, falling back to a text hash to avoid skew on null ids."""
    return coalesce(col("doc_id").cast("long"), xxhash64(text_or_empty()))


def content_hash(df: DataFrame) -> Column:
    """Hash all columns for use as a deterministic tiebreaker."""
    return xxhash64(
        *(col(quote_identifier(name)).cast("string") for name in df.columns)
    )


def quote_identifier(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def make_temp_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Generate temporary column names that do not collide with the columns of `df`."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + base_name in existing_names for base_name in base_names):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def prevent_inlining(value: Column) -> Column:
    """Wrap `value` so that the optimizer cannot inline it into downstream filters and lambdas."""
    return explode(array(value))


def record(**fields: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def with_non_inlined_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but avoid recomputing them (see `prevent_inlining`)."""
    return df.drop(*columns).select("*", inline(array(record(**columns))))


def expand_struct(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    (temp_col,) = make_temp_column_names(df, "fields")
    df = df.withColumn(temp_col, struct_expr)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )
