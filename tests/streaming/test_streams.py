import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans.gold.figures import DAILY_KPIS
from tallyhouse.plans.silver.payments import PAYMENTS, QUARANTINE
from tallyhouse.sources.feeds import CUSTOMERS, TRANSACTIONS
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import alerts, customers, enrichment, monitor, payments
from tests.rows import (
    timestamp_at,
    customer_change,
    create_df,
    iso_timestamp_at,
    write_landing_file,
    payment,
    create_silver_df,
    values,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends Bronze rows to a feed's folder and opens a new stream on it."""

    def append_and_read_stream(feed, *rows):
        folder = str(tmp_path / feed.name)
        create_df(spark, feed, rows).coalesce(1).write.mode("append").parquet(folder)
        return spark.readStream.schema(feed.schema).parquet(folder)

    return append_and_read_stream


@pytest.fixture
def restarted(warehouse):
    """Return a helper that reopens the warehouse to simulate a process restart."""
    return lambda: Warehouse(warehouse.spark, warehouse.path)


def test_batch_retry_after_post_write_failure_is_idempotent(deliver, restarted):
    def crash(_warehouse):
        raise RuntimeError("rehearsed crash")

    stream = deliver(TRANSACTIONS, payment("good"), payment("bad", status=None))
    with pytest.raises(StreamingQueryException, match="rehearsed crash"):
        payments.stream_payments(restarted(), stream, crash)
    payments.stream_daily_figures(restarted(), stream)
    assert values(restarted().read(PAYMENTS), "transaction_id") == ["good"]
    assert values(restarted().read(QUARANTINE), "transaction_id") == ["bad"]
    assert values(restarted().read(DAILY_KPIS), "nb_transactions") == [1]


def test_second_job_catches_up_on_already_ingested_payments(deliver, restarted):
    stream = deliver(TRANSACTIONS, payment())
    payments.stream_payments(restarted(), stream)
    payments.stream_daily_figures(restarted(), stream)
    assert values(restarted().read(DAILY_KPIS), "nb_transactions") == [1]


def test_lateness_is_evaluated_per_payment_and_unaffected_by_future_dates(
    deliver, restarted
):
    batches = [
        [payment("first"), payment("future", event_ts="2099-01-01")],
        [payment("just in time", _ingested_at=timestamp_at(hours=96))],
        [
            payment(transaction_id, _ingested_at=timestamp_at(hours=96, seconds=1))
            for transaction_id in ("too late", "first")
        ],
    ]
    for rows in batches:
        payments.stream_daily_figures(restarted(), deliver(TRANSACTIONS, *rows))
    assert values(restarted().read(DAILY_KPIS), "nb_transactions") == [2]
    assert values(restarted().read(payments.TOO_LATE), "transaction_id") == ["too late"]


def test_burst_alerts_are_raised_at_threshold_and_retracted_below_it(
    deliver, restarted
):
    def process_batch(*rows):
        alerts.stream_burst_alerts(restarted(), deliver(TRANSACTIONS, *rows))
        return values(restarted().read(alerts.BURST_ALERTS), "transaction_id")

    burst = [
        payment(f"t{n}", event_ts=iso_timestamp_at(seconds=13 * n)) for n in range(10)
    ]
    assert process_batch(*burst[1:]) == []
    assert process_batch(burst[0]) == [f"t{n}" for n in range(10)]
    assert (
        process_batch(
            payment("t9", status="FAILED", _ingested_at=timestamp_at(hours=1))
        )
        == []
    )


def test_amount_alerts_use_fixed_baselines_and_skip_known_ids(
    spark, landing, restarted
):
    history_df = create_silver_df(
        spark, [payment(f"old{n}", amount=str(10 * n)) for n in range(1, 6)]
    )
    for i, transaction_ids in enumerate(
        [["old1", "a"], ["a", "b", "c", "d", "e", "f"]]
    ):
        lines = [
            payment(transaction_id, amount="50000")
            for transaction_id in transaction_ids
        ]
        write_landing_file(landing, TRANSACTIONS, f"f{i}.json", lines, hour=i)
        alerts.stream_amount_alerts(restarted(), landing, history_df)
    assert values(restarted().read(alerts.AMOUNT_ALERTS), "transaction_id") == list(
        "abcdef"
    )


def test_tombstone_persists_until_newer_change(deliver, restarted):
    def process_change(row):
        customers.stream_latest_state(restarted(), deliver(CUSTOMERS, row))
        return values(customers.get_current_customers(restarted()), "last_seq")

    assert process_change(customer_change(5, "DELETE")) == []
    assert process_change(customer_change(4)) == []
    assert process_change(customer_change(6)) == [6]


def test_payment_is_enriched_with_late_arriving_customer_version(deliver, restarted):
    def process_batch(new_payments, new_changes):
        streams = deliver(TRANSACTIONS, *new_payments), deliver(CUSTOMERS, *new_changes)
        enrichment.stream_enriched_payments(restarted(), *streams)
        return values(restarted().read(enrichment.ENRICHED), "version_match", "city")

    assert process_batch([payment()], []) == [("unknown_customer", None)]
    assert process_batch(
        [], [customer_change(1), customer_change(20, city="Dakar")]
    ) == [("exact", "Lyon")]


def test_monitor_updates_open_windows_across_restarts(deliver, restarted):
    def process_batch(*rows):
        monitor.stream_quality(restarted(), deliver(TRANSACTIONS, *rows))
        return values(
            restarted().read(monitor.MONITOR), "period_start", "n_rows", "alarm"
        )

    window_starts = [timestamp_at(hours=hour) for hour in (-18, -12, -6, 0)]
    rows_at_threshold = [payment()] * 97 + [payment(None)] * 3
    assert process_batch(*rows_at_threshold) == [
        (start, 100, False) for start in window_starts
    ]
    assert process_batch(payment(None)) == [
        (start, 101, True) for start in window_starts
    ]
    windows_after_late_row = process_batch(
        payment(None, _ingested_at=timestamp_at(days=-30))
    )
    assert [row_count for _, row_count, _ in windows_after_late_row] == [1] * 4 + [
        101
    ] * 4
