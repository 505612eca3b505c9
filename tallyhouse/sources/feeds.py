"""Definitions of the three source feeds, and readers for the Parquet exports used as job inputs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

PROVENANCE_COLUMNS = ("_source_file", "_ingested_at")
LABEL_SCHEMA = "transaction_id string, scenario string"


@dataclass(frozen=True)
class Feed:
    """A record type that the source delivers as JSON Lines files."""

    name: str
    export: str
    id_column: str
    columns: tuple[str, ...]
    integer_columns: tuple[str, ...] = ()

    @property
    def folder(self) -> str:
        """The feed's input path, relative to the landing directory."""
        return f"raw/{self.name}"

    @property
    def bronze_table(self) -> str:
        """The name of the Bronze table that the feed is ingested into."""
        return f"bronze_{self.name}"

    @property
    def bronze_columns(self) -> tuple[str, ...]:
        """The business columns of the data contract, followed by the metadata columns."""
        return (*self.columns, "_rescued_data", *PROVENANCE_COLUMNS)

    @property
    def schema(self) -> str:
        """The DDL schema of `bronze_columns`. Values remain strings until validated in Silver."""
        types = {
            "_ingested_at": "timestamp",
            **dict.fromkeys(self.integer_columns, "bigint"),
        }
        return ", ".join(
            f"{name} {types.get(name, 'string')}" for name in self.bronze_columns
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the previously ingested rows from the feed's export in `data_dir`."""
        return _read_export(spark, data_dir, self.export, self.schema)


PAYMENT_FIELDS = (
    "customer_id",
    "merchant_id",
    "amount",
    "currency",
    "channel",
    "status",
    "event_ts",
    "device_os",
)
CUSTOMER_FIELDS = ("full_name", "phone", "city", "kyc_level", "status", "created_at")
MERCHANT_FIELDS = ("merchant_name", "category", "city", "onboarded_at")

TRANSACTIONS = Feed(
    name="transactions",
    export="transaction_feed",
    id_column="transaction_id",
    columns=("transaction_id", *PAYMENT_FIELDS),
)
CUSTOMERS = Feed(
    name="customers_cdc",
    export="customer_feed",
    id_column="customer_id",
    columns=("customer_id", "op", "seq", "changed_at", *CUSTOMER_FIELDS),
    integer_columns=("seq",),
)
MERCHANTS = Feed(
    name="merchants",
    export="merchant_feed",
    id_column="merchant_id",
    columns=("merchant_id", *MERCHANT_FIELDS),
)
FEEDS = (TRANSACTIONS, CUSTOMERS, MERCHANTS)


def read_landing_lines(spark: SparkSession, data_dir: str, *feeds: Feed) -> DataFrame:
    """Read archived files awaiting ingestion, one row per line, for `feeds` (default: all)."""
    schema = "file_name string, folder string, line_no long, line_text string, landed_at timestamp"
    lines = _read_export(spark, data_dir, "landing_lines", schema)
    return (
        lines.filter(lines["folder"].isin([feed.folder for feed in feeds]))
        if feeds
        else lines
    )


def read_fraud_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read confirmed fraud labels. For training and evaluation only, never for tables or rules."""
    return _read_export(spark, data_dir, "fraud_truth", LABEL_SCHEMA)


def _read_export(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
