"""Builders for small test inputs. All names, numbers and IDs are synthetic."""

import json
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.plans.silver.payments import clean_payments
from tallyhouse.sources.feeds import TRANSACTIONS, Feed
from tallyhouse.sources.scratch import materialize

BASE_TIME = datetime(2025, 12, 1, 12, tzinfo=UTC)
_INGESTION_METADATA = {
    "_source_file": "a.json",
    "_ingested_at": BASE_TIME + timedelta(hours=4),
}


def timestamp_at(**offset: float) -> datetime:
    """Return `BASE_TIME` plus the given offset."""
    return BASE_TIME + timedelta(**offset)


def iso_timestamp_at(**offset: float) -> str:
    """Return `timestamp_at` as an ISO 8601 string in the source's format."""
    return (
        timestamp_at(**offset).isoformat(timespec="microseconds").replace("+00:00", "Z")
    )


def payment(transaction_id: str | None = "t1", **values) -> dict:
    """Build a raw payment with valid defaults, overridden by `values`."""
    return {
        "transaction_id": transaction_id,
        "customer_id": "ann",
        "merchant_id": "shop",
        "amount": "10.00",
        "currency": "EUR",
        "channel": "APP",
        "status": "SUCCESS",
        "event_ts": iso_timestamp_at(),
        **_INGESTION_METADATA,
        **values,
    }


def customer_change(seq: int | None, op: str | None = "UPDATE", **values) -> dict:
    """Build a customer CDC record, by default timestamped `seq` hours after midnight."""
    return {
        "customer_id": "ann",
        "op": op,
        "seq": seq,
        "changed_at": iso_timestamp_at(hours=(seq or 0) - 12),
        "full_name": "Ann Example",
        "phone": "+00 1234 5678",
        "city": "Lyon",
        "kyc_level": "BASIC",
        "status": "ACTIVE",
        **_INGESTION_METADATA,
        **values,
    }


def merchant(merchant_id: str | None = "shop", **values) -> dict:
    """Build a merchant record."""
    record = {
        "merchant_id": merchant_id,
        "merchant_name": "Corner shop",
        "category": "FOOD",
    }
    return {**record, **_INGESTION_METADATA, **values}


def arrow_table(schema: str, rows: Iterable[dict | Sequence]) -> pa.Table:
    """Build an Arrow table from dicts or tuples, using a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str | Feed, rows: Iterable[dict | Sequence]
) -> DataFrame:
    """Create a DataFrame from the rows, using a DDL schema or a feed's Bronze schema."""
    schema = schema.schema if isinstance(schema, Feed) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def create_silver_df(spark: SparkSession, payments: Iterable[dict]) -> DataFrame:
    """Clean the raw payments and materialize the result."""
    return materialize(clean_payments(create_df(spark, TRANSACTIONS, payments)))


def as_line(record: dict | str) -> str:
    """Serialize a record as source JSON, without ingestion metadata. Strings pass through."""
    if isinstance(record, str):
        return record
    return json.dumps(
        {key: value for key, value in record.items() if key not in _INGESTION_METADATA}
    )


def write_landing_file(
    landing_dir: str, feed: Feed, name: str, lines: Iterable[dict | str], hour: int = 4
) -> None:
    """Write a file to the feed's landing folder, with an mtime `hour` hours after `BASE_TIME`."""
    path = Path(landing_dir, feed.folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{as_line(line)}\n" for line in lines), "utf-8")
    os.utime(path, (timestamp_at(hours=hour).timestamp(),) * 2)


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or tuples for several (default: all), nulls first."""
    table = df.select(*columns or df.columns).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows
