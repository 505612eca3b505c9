"""Ingest JSON Lines files into Bronze exactly once, with schema evolution and no data loss."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    explode,
    json_object_keys,
    lit,
    map_from_arrays,
    size,
    when,
)

from tallyhouse.functions.json_lines import JsonMember, is_blank, parse_json_members
from tallyhouse.session import run_together
from tallyhouse.sources import landing
from tallyhouse.sources.catalog import BY_INGESTION_DAY
from tallyhouse.sources.feeds import FEEDS, PROVENANCE_COLUMNS, Feed
from tallyhouse.sources.landing import LINE
from tallyhouse.sources.streams import process_available_batches
from tallyhouse.sources.tables import WritePlan, Progress, Table
from tallyhouse.sources.warehouse import Warehouse

UNMAPPED_LINE_COLUMN = "_unmapped_line"
COLUMN_NAME_PATTERN = r"^[a-z][a-z0-9_]*\z"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Drop blank landing lines and parse the JSON members of the rest."""
    return parse_json_members(lines.filter(~is_blank(LINE)), LINE)


def to_bronze(parsed: DataFrame, feed: Feed, added: Sequence[str] = ()) -> DataFrame:
    """Convert each parsed line to a Bronze row with the feed's columns and any `added` columns.

    To avoid data loss, the raw line is kept in `_rescued_data` if it is malformed or has a type
    mismatch, and in `UNMAPPED_LINE_COLUMN` if it has a key with no matching column.
    """
    column_names = [*feed.columns, *added]
    columns = {name: JsonMember(name).text() for name in column_names}
    is_malformed = col("keys").isNull()
    for name in feed.integer_columns:
        int_value = JsonMember(name).integer()
        is_malformed |= columns[name].isNotNull() & int_value.isNull()
        columns[name] = int_value
    return parsed.select(
        *(columns[name].alias(name) for name in feed.columns),
        when(is_malformed, col(LINE)).alias("_rescued_data"),
        *PROVENANCE_COLUMNS,
        when(_has_unknown_keys(col("keys"), column_names), col(LINE)).alias(
            UNMAPPED_LINE_COLUMN
        ),
        *(columns[name].alias(name) for name in added),
    )


def read_landing_files(spark: SparkSession, landing_dir: str, feed: Feed) -> DataFrame:
    """Read the feed's landing files as Bronze rows without writing anything."""
    parsed = parse_lines(landing.read_lines(spark, landing_dir, feed))
    return to_bronze(parsed, feed).select(*feed.bronze_columns)


def ingest(warehouse: Warehouse, landing_dir: str, feed: Feed) -> Table:
    """Append the feed's unprocessed files to its Bronze table and return the table."""
    table = warehouse.table(feed.bronze_table).create(feed.schema)

    def append_batch(lines: DataFrame, progress: Progress) -> None:
        added = get_added_columns(table, feed)
        added += _discover_new_keys(lines, [*feed.columns, *added])
        bronze_df = to_bronze(parse_lines(lines), feed, added)
        # When partitioned by ingestion date, the target partitions are known without parsing.
        by_ingest_date = table.layout.partition == BY_INGESTION_DAY.partition
        table.append(
            (
                WritePlan(bronze_df)
                if by_ingest_date and table.can_take_in_place(lines)
                else bronze_df
            ),
            progress,
        )

    if landing.feed_folder_exists(warehouse.spark, landing_dir, feed):
        lines = landing.stream_lines(warehouse.spark, landing_dir, feed)
        process_available_batches(lines, warehouse.checkpoint(table.name), append_batch)
    return table


def ingest_all(
    warehouse: Warehouse, landing_dir: str, feeds: Sequence[Feed] = FEEDS
) -> list[Table]:
    """Run `ingest` for the given feeds concurrently. Only their directories are read."""
    tasks = (partial(ingest, warehouse, landing_dir, feed) for feed in feeds)
    return run_together(warehouse.spark, *tasks)


def load_export(warehouse: Warehouse, data_dir: str, *feeds: Feed) -> None:
    """Bootstrap the feeds' Bronze tables from an export of rows ingested elsewhere. Idempotent."""

    def load_feed(feed: Feed) -> None:
        df = feed.read(warehouse.spark, data_dir)
        table = warehouse.table(feed.bronze_table)
        if not table.has_absorbed(progress := {feed.export: 1}):
            table.append(WritePlan(df) if table.can_take_in_place(df) else df, progress)

    run_together(warehouse.spark, *(partial(load_feed, feed) for feed in feeds))


def get_added_columns(table: Table, feed: Feed) -> list[str]:
    """Return the table's business columns that are not in the feed's declared schema."""
    return [
        name for name in table.columns if name not in feed.columns and name[0] != "_"
    ]


def extract_added_values(table: Table, feed: Feed) -> DataFrame:
    """Unpivot the columns outside the feed's declared schema into one row per non-null value."""
    df = table.read()
    added = get_added_columns(table, feed)
    id_columns = ["_source_file", feed.id_column]
    value_map = map_from_arrays(lit(added), array(*added)).cast("map<string,string>")
    unpivoted = df.select(
        *id_columns, explode(value_map).alias("column_name", "column_value")
    )
    return unpivoted.filter(col("column_value").isNotNull())


def _discover_new_keys(lines: DataFrame, known_keys: Sequence[str]) -> list[str]:
    """Return the new JSON keys to add as columns."""
    # Prefilter with a lenient key-only parse, so that nearly all lines skip a second strict parse.
    candidates = lines.filter(_has_unknown_keys(json_object_keys(LINE), known_keys))
    unknown_key = explode(array_except("keys", lit(list(known_keys)))).alias("key")
    new_keys = (
        parse_lines(candidates)
        .select(unknown_key)
        .filter(col("key").rlike(COLUMN_NAME_PATTERN))
    )
    return sorted(key for (key,) in new_keys.distinct().collect())


def _has_unknown_keys(keys: Column, known_keys: Sequence[str]) -> Column:
    return size(array_except(keys, lit(list(known_keys)))) > 0
