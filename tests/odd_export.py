"""Small synthetic test exports with nulls, ties, duplicates, malformed text and hot keys."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse.sources.feeds import CUSTOMERS, MERCHANTS, TRANSACTIONS
from tests.rows import (
    arrow_table,
    as_line,
    timestamp_at,
    customer_change,
    iso_timestamp_at,
    merchant,
    payment,
)

SCHEMAS = {
    TRANSACTIONS.export: TRANSACTIONS.schema,
    CUSTOMERS.export: CUSTOMERS.schema,
    MERCHANTS.export: MERCHANTS.schema,
    "landing_lines": (
        "file_name string, folder string, line_no bigint, line_text string, landed_at timestamp"
    ),
    "fraud_truth": "transaction_id string, scenario string",
}
EDGE_CASE_AMOUNTS = (
    None,
    "",
    "0",
    "-3",
    "12,50",
    "1,234.56",
    "1 234.56",
    " 7 ",
    "1E3",
    "NaN",
    "0.005",
)
EDGE_CASE_TIMESTAMPS = (
    None,
    "2025",
    "2025-11-31",
    "2025-12-02",
    "2099-01-01",
    "2025-12-02 23:30:00-02:00",
)
TRUNCATED_JSON = '{"transaction_id": "t7", "customer_id": "c1", "merchant_id": "m'


def write_export(output_dir: Path, tables: dict[str, list]) -> str:
    """Write the five export tables as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate edge-case rows for all five export tables, keyed by table name."""
    generator = _EdgeCaseSource(seed)
    burst_payments = [
        payment(
            f"{customer_id}-{n}",
            customer_id=customer_id,
            merchant_id=f"m{n % 3}",
            event_ts=iso_timestamp_at(seconds=interval * n),
        )
        for customer_id, interval in (("c0", 0), ("c1", 9), ("c2", 14))
        for n in range(24)
    ]
    large_payments = [
        payment(f"l{n}", amount=str(10 ** (n + 3)), currency=None) for n in range(5)
    ]
    corrupt_records = [
        {**generator.provenance(), "_rescued_data": TRUNCATED_JSON} for _ in range(4)
    ]
    return {
        TRANSACTIONS.export: [
            *generator.payments(600),
            *burst_payments,
            *large_payments,
            *corrupt_records,
        ],
        CUSTOMERS.export: [*generator.changes(240), *corrupt_records],
        MERCHANTS.export: [*generator.merchants(25), *corrupt_records],
        "landing_lines": generator.landing_lines(),
        "fraud_truth": [
            *((row["transaction_id"], "burst") for row in burst_payments[::2]),
            *(
                (transaction_id, "big_amount")
                for transaction_id in ("l0", "l4", "never sent")
            ),
        ],
    }


def make_tables_with_fraud() -> dict[str, list]:
    """Extend `make_edge_case_tables` with eight weeks of payments.

    Volume is higher on weekends, and each day has one big-amount fraud and one fraud burst.
    """
    tables = make_edge_case_tables()
    generator = _EdgeCaseSource(1)
    customer_ids = [f"regular{i}" for i in range(250)]
    tables[CUSTOMERS.export] += [
        customer_change(1, customer_id=customer_id) for customer_id in customer_ids
    ]

    def add_payment(
        customer_id: str, day: int, second: float, scenario: str | None = None
    ) -> None:
        transaction_id = f"p{generator.getrandbits(64)}"
        amount = generator.lognormvariate(3, 0.7) * (
            200 if scenario == "big_amount" else 1
        )
        row = payment(
            transaction_id,
            customer_id=customer_id,
            merchant_id=generator.key("m", 16),
            amount=f"{amount:.2f}",
            currency=generator.mostly("EUR", None),
            channel=generator.mostly("APP", None, "QR"),
            status="SUCCESS" if scenario else generator.mostly("SUCCESS", "FAILED"),
            event_ts=iso_timestamp_at(days=day, seconds=second),
            _ingested_at=timestamp_at(days=day + generator.mostly(1, 2, 9)),
        )
        tables[TRANSACTIONS.export].append(row)
        tables["fraud_truth"] += [(transaction_id, scenario)] if scenario else []

    for day in range(-21, 35):
        for _ in range(180 if timestamp_at(days=day).weekday() >= 5 else 60):
            add_payment(
                generator.choice(customer_ids), day, generator.uniform(-40_000, 40_000)
            )
        add_payment(generator.choice(customer_ids), day, 0, "big_amount")
        fraudster_id = generator.choice(customer_ids)
        for _ in range(12):
            add_payment(fraudster_id, day, generator.uniform(0, 300), "burst")
    return tables


class _EdgeCaseSource(random.Random):
    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def key(self, prefix: str, cardinality: int) -> str | None:
        """Sample one of `cardinality` IDs. The first is a hot key with about a third of the rows."""
        index = 0 if self.random() < 1 / 3 else self.randrange(cardinality)
        return self.mostly(f"{prefix}{index}", None, "", f" {prefix}1")

    def provenance(self) -> dict:
        batch = self.randrange(12)
        return {
            "_source_file": f"f_{batch:02}.json",
            "_ingested_at": timestamp_at(days=2 + batch // 2),
        }

    def payments(self, count: int) -> list[dict]:
        return [
            payment(
                self.key("t", 1200),
                customer_id=self.key("c", 30),
                merchant_id=self.key("m", 16),
                amount=self.mostly(
                    str(self.choice([5, 5, 20, 35, 90, 900_000])), *EDGE_CASE_AMOUNTS
                ),
                currency=self.mostly("EUR", None, "XOF"),
                channel=self.mostly("APP", None, "qr"),
                status=self.mostly(
                    "SUCCESS", None, "FAILED", "FAILED", "PENDING", " success"
                ),
                event_ts=self.mostly(
                    iso_timestamp_at(minutes=30 * self.randrange(150)),
                    *EDGE_CASE_TIMESTAMPS,
                ),
                device_os=self.mostly(None, "ios"),
                **self.provenance(),
            )
            for _ in range(count)
        ]

    def changes(self, count: int) -> list[dict]:
        rows = [
            customer_change(
                self.mostly(self.randrange(90), None, 7),
                self.choice(
                    ["INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE", "delete", None]
                ),
                customer_id=self.key("c", 26),
                full_name=self.mostly("Ann Example", None, "", "𝒜da"),
                phone=self.mostly(None, "123", "0000-0001", "00000001", "+00 000 002"),
                city=self.choice(["Lyon", "Lyon", "Dakar", None]),
                **self.mostly(
                    {}, {"changed_at": None}, {"changed_at": iso_timestamp_at(days=-9)}
                ),
                **self.provenance(),
            )
            for _ in range(count)
        ]
        return rows + rows[: count // 10]

    def merchants(self, count: int) -> list[dict]:
        return [
            merchant(
                self.key("m", 16),
                merchant_name=self.choice(["Corner shop", 'The "Café" \\ bar', None]),
                category=self.choice(["FOOD", "FUEL", None]),
                onboarded_at=self.choice(EDGE_CASE_TIMESTAMPS),
                **self.provenance(),
            )
            for _ in range(count)
        ]

    def landing_lines(self) -> list[tuple]:
        """Generate the lines of four landing files per feed.

        The first file predates the export, so its records take precedence in deduplication.
        """
        rows = [
            (
                "notes.json",
                "source_state",
                1,
                as_line(payment("hidden")),
                timestamp_at(days=36),
            )
        ]
        for day in (1, 36, 39, 42):
            records_by_feed = {
                TRANSACTIONS: self.payments(60),
                CUSTOMERS: self.changes(15),
                MERCHANTS: self.merchants(3),
            }
            for feed, records in records_by_feed.items():
                drifted_records = [
                    {**record, **self.mostly({}, {f"key_{day}": [1]})}
                    for record in records
                ]
                rows += [
                    (
                        f"g_{day:02}.json",
                        feed.folder,
                        line_no,
                        as_line(line),
                        timestamp_at(days=day, hours=line_no),
                    )
                    for line_no, line in enumerate(
                        [*drifted_records, TRUNCATED_JSON, " \t", "[1]"], 1
                    )
                ]
        return rows
