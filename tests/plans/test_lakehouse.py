import pytest

from tallyhouse import cli
from tallyhouse.jobs import JOBS
from tallyhouse.operators.checks import IntegrityError
from tallyhouse.plans.fraud.refresh import AlertConfig
from tallyhouse.plans.gold.figures import CUSTOMER_360, DAILY_KPIS
from tallyhouse.plans.lakehouse import pipeline
from tallyhouse.plans.silver import customers
from tallyhouse.sources.feeds import CUSTOMERS, MERCHANTS, TRANSACTIONS
from tests.rows import (
    customer_change,
    iso_timestamp_at,
    write_landing_file,
    merchant,
    payment,
    values,
)


def write_first_batch(landing_dir):
    payments = [
        payment(
            "displaced", amount="7", channel="QR", event_ts=iso_timestamp_at(days=-1)
        ),
        payment("early", customer_id="newcomer", merchant_id="announced late"),
        payment("resent"),
        payment("last", customer_id="leaver"),
        payment("mended", amount=None),
    ]
    write_landing_file(landing_dir, TRANSACTIONS, "first.json", payments)
    write_landing_file(
        landing_dir,
        CUSTOMERS,
        "first.json",
        [customer_change(1), customer_change(2, customer_id="leaver")],
    )
    write_landing_file(landing_dir, MERCHANTS, "first.json", [merchant()])


def write_second_batch(landing_dir):
    write_landing_file(
        landing_dir, TRANSACTIONS, "overlooked.json", [payment("displaced")], hour=1
    )
    payments = [payment("resent", amount="99"), payment("mended"), payment(None)]
    write_landing_file(landing_dir, TRANSACTIONS, "second.json", payments, hour=90)
    cdc_rows = [
        customer_change(3, city="Dakar"),
        customer_change(4, customer_id="newcomer"),
        customer_change(5, "DELETE", customer_id="leaver"),
    ]
    write_landing_file(landing_dir, CUSTOMERS, "second.json", cdc_rows, hour=90)
    merchants = [merchant("announced late"), merchant(category="FUEL")]
    write_landing_file(landing_dir, MERCHANTS, "second.json", merchants, hour=90)


def test_resumed_incremental_load_matches_full_load(
    spark, landing, tmp_path, monkeypatch
):
    def run_pipeline(environment):
        options = pipeline.PipelineOptions(
            customer_marts=True, star=True, alerting=AlertConfig()
        )
        return pipeline.run(spark, landing, str(tmp_path), environment, options)

    def raise_integrity_error(_history):
        raise IntegrityError("rehearsed failure")

    write_first_batch(landing)
    published_kpis = values(run_pipeline("dev").read(DAILY_KPIS))
    write_second_batch(landing)
    with monkeypatch.context() as patch, pytest.raises(
        IntegrityError, match="rehearsed"
    ):
        patch.setattr(customers, "require_consistent", raise_integrity_error)
        run_pipeline("dev")
    interrupted = pipeline.open_environment(spark, str(tmp_path), "dev")
    assert values(interrupted.read(DAILY_KPIS)) == published_kpis
    assert pipeline.open_environment(spark, str(tmp_path), "prod").tables() == []

    resumed = run_pipeline("dev")
    full_load = run_pipeline("prod")
    counts = values(
        resumed.read(CUSTOMER_360), "customer_id", "city", "nb_transactions"
    )
    assert counts == [("ann", "Dakar", 3), ("newcomer", "Lyon", 1)]
    assert len(full_load.tables()) == 22
    for table in full_load.tables():
        assert values(resumed.read(table.name)) == values(table.read()), table.name

    versions = [table.version for table in resumed.tables()]
    assert [table.version for table in run_pipeline("dev").tables()] == versions


def test_rejects_unknown_environment(spark, landing, tmp_path):
    with pytest.raises(ValueError, match="staging"):
        pipeline.run(spark, landing, str(tmp_path), "staging")


def test_cli_runs_commands_against_environment(spark, landing, tmp_path, capsys):
    def run_cli(*args):
        capsys.readouterr()
        cli.main([*args, "--root", str(tmp_path), "--environment", "prod"])
        return capsys.readouterr().out

    for name in ("a", "b"):
        write_landing_file(
            landing, TRANSACTIONS, f"{name}.json", [payment(name, amount="1,25")]
        )
        output = run_cli("run", "--landing", landing, *["--marts"] * (name == "b"))
    assert "2.50" in output
    assert "duplicate_id" in run_cli("audit", "--landing", landing)
    with pytest.raises(IntegrityError, match="comma_amount"):
        run_cli("audit", "--landing", landing, "--max-share", "comma_amount", "0.5")
    assert len(run_cli("compact").splitlines()) == 4
    labels_path = tmp_path / "labels.json"
    secret_path = tmp_path / "secret"
    labels_path.write_text('{"transaction_id": "a", "scenario": "burst"}')
    assert "recall_rate" in run_cli("evaluate", "--labels", str(labels_path))
    # Dummy secret for this test.
    secret_path.write_text("test-secret")
    run_cli("mask", "--secret-file", str(secret_path))
    assert "kyc_level" in run_cli("sql", "SELECT * FROM customers_for_support")
    assert run_cli("erase") == ""
    assert "2.50" in run_cli("sql", f"SELECT revenue FROM {DAILY_KPIS}")
    assert "withdrew 1 payments" in run_cli("recall", "a.json")
    assert "1.25" in run_cli("sql", f"SELECT revenue FROM {DAILY_KPIS}")


def test_cli_lists_and_runs_jobs(spark, data_root, tmp_path, capsys):
    cli.main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "job",
            "profile_status",
            "--data-dir",
            f"{data_root}/sf0.001",
            "--output",
            output_path,
        ]
    )
    assert "SUCCESS" in values(spark.read.parquet(output_path), "status")
