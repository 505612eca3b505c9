"""Command-line interface for scheduled and interactive use."""

import argparse
from collections.abc import Callable, Sequence
from pathlib import Path

from tallyhouse.jobs import JOBS
from tallyhouse.operators.checks import require_no_violations
from tallyhouse.operators.dedup import first_per_key
from tallyhouse.plans.bronze.compaction import compact
from tallyhouse.plans.fraud.evaluation import evaluate_rules
from tallyhouse.plans.fraud.refresh import AlertConfig
from tallyhouse.plans.fraud.rules import ALERTS
from tallyhouse.plans.lakehouse import pipeline
from tallyhouse.plans.lakehouse.audit import FINDINGS, audit
from tallyhouse.plans.lakehouse.dictionary import build_data_dictionary
from tallyhouse.plans.privacy.erasure import erase_closed_customers
from tallyhouse.plans.privacy.roles import publish_views
from tallyhouse.plans.quality.controls import QualityControls, refresh_metrics
from tallyhouse.plans.quality.expectations import enforce_failure_thresholds
from tallyhouse.plans.quality.recall import recall_files
from tallyhouse.plans.silver.payments import PAYMENTS, QUARANTINE
from tallyhouse.session import build_session
from tallyhouse.sources.feeds import LABEL_SCHEMA
from tallyhouse.sources.warehouse import Warehouse

_CONTROL_FLAGS = {
    "gate": "hold back files in which over a tenth of the rows are rejected",
    "strict": "also reject decimal commas and merchants that are not announced",
    "replay": "repair the quarantine and release the rows that pass by now",
    "expectations": "store the quality metrics after the run",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exceptions propagate so the process exits with a non-zero status."""
    args = _build_parser().parse_args(argv)
    args.command(args)


def _cmd_run(args: argparse.Namespace) -> None:
    """Process newly landed files through the Bronze, Silver and Gold layers."""
    options = pipeline.PipelineOptions(
        _build_controls(args),
        new_customer_fields=args.new_customer_fields,
        customer_marts=args.marts,
        star=args.marts,
        alerting=AlertConfig() if args.marts else None,
    )
    warehouse = pipeline.run_on_warehouse(_open_warehouse(args), args.landing, options)
    pipeline.summarize_tables(warehouse).show(truncate=False)


def _cmd_audit(args: argparse.Namespace) -> None:
    """Show audit checks, findings and quality metrics; fail if a check or threshold is violated."""
    warehouse = _open_warehouse(args)
    checks = audit(warehouse, args.landing, _build_controls(args))
    metrics = refresh_metrics(warehouse).read()
    for report in (checks, warehouse.read(FINDINGS), metrics):
        report.show(truncate=False)
    require_no_violations({"proofs that do not hold": checks.filter("NOT holds")})
    enforce_failure_thresholds(
        metrics, {name: float(rate) for name, rate in args.max_share}
    )


def _cmd_recall(args: argparse.Namespace) -> None:
    """Roll back bad payment files from Silver and Gold; marts are updated on the next run."""
    warehouse = _open_warehouse(args)
    files = warehouse.spark.createDataFrame(args.files, "string").toDF("_source_file")
    withdrawn, promoted = recall_files(warehouse, files)
    print(f"withdrew {withdrawn.count()} payments and promoted {promoted.count()}")


def _cmd_describe(args: argparse.Namespace) -> None:
    """Show the data dictionary."""
    data_dictionary = build_data_dictionary(_open_warehouse(args))
    data_dictionary.show(data_dictionary.count(), truncate=False)


def _cmd_evaluate(args: argparse.Namespace) -> None:
    """Show precision and recall of the stored fraud alerts."""
    warehouse = _open_warehouse(args)
    labels = warehouse.spark.read.schema(LABEL_SCHEMA).json(
        args.labels, mode="FAILFAST"
    )
    deduped_labels = first_per_key(labels, ["transaction_id"], ["scenario"])
    evaluate_rules(
        warehouse.read(ALERTS), deduped_labels, warehouse.read(PAYMENTS)
    ).show()


def _cmd_mask(args: argparse.Namespace) -> None:
    """Publish a masked view of the customer history for each role."""
    publish_views(_open_warehouse(args), args.secret_file.read_text("utf-8").strip())


def _cmd_compact(args: argparse.Namespace) -> None:
    """Compact small files in incrementally loaded tables and print the obsolete directories."""
    warehouse = _open_warehouse(args)
    for table_name in (*pipeline.LAYERS["bronze"], PAYMENTS, QUARANTINE):
        for obsolete_dir in compact(warehouse, table_name):
            print(obsolete_dir)


def _cmd_erase(args: argparse.Namespace) -> None:
    """Erase personal data for closed accounts; fail if old directories may still contain it."""
    erase_closed_customers(_open_warehouse(args))


def _cmd_sql(args: argparse.Namespace) -> None:
    """Run a SQL query against the warehouse tables."""
    warehouse = _open_warehouse(args)
    warehouse.register_views()
    warehouse.spark.sql(args.query).show(truncate=False)


def _cmd_job(args: argparse.Namespace) -> None:
    """Run one job on exported tables."""
    result = JOBS[args.name](build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _cmd_jobs(_args: argparse.Namespace) -> None:
    """List the available jobs and their descriptions."""
    for name, job in JOBS.items():
        print(f"{name}: {job.__doc__.splitlines()[0]}")


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return pipeline.open_environment(build_session(), args.root, args.environment)


def _build_controls(args: argparse.Namespace) -> QualityControls:
    return QualityControls(**{name: getattr(args, name) for name in _CONTROL_FLAGS})


def _build_parser() -> argparse.ArgumentParser:
    env_parser = argparse.ArgumentParser(add_help=False)
    env_parser.add_argument(
        "--root", required=True, help="the folder that holds all environments"
    )
    env_parser.add_argument(
        "--environment", choices=pipeline.ENVIRONMENTS, default="dev"
    )
    landing_parser = argparse.ArgumentParser(add_help=False)
    landing_parser.add_argument(
        "--landing", required=True, help="the folder that holds raw/"
    )
    for name, help_text in _CONTROL_FLAGS.items():
        landing_parser.add_argument(f"--{name}", action="store_true", help=help_text)

    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="A payments lakehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command("run", _cmd_run, env_parser, landing_parser)
    run_parser.add_argument(
        "--marts",
        action="store_true",
        help="also refresh the star schema and the fraud tables",
    )
    run_parser.add_argument(
        "--new-customer-fields",
        action="store_true",
        help="carry added fields into Silver and Gold",
    )
    add_command("audit", _cmd_audit, env_parser, landing_parser).add_argument(
        "--max-share",
        nargs=2,
        action="append",
        default=[],
        metavar=("EXPECTATION", "SHARE"),
    )
    add_command("evaluate", _cmd_evaluate, env_parser).add_argument(
        "--labels",
        required=True,
        help="JSON Lines of confirmed frauds: transaction_id, scenario",
    )
    add_command("mask", _cmd_mask, env_parser).add_argument(
        "--secret-file",
        required=True,
        type=Path,
        help="holds the key for the analysts' tokens",
    )
    add_command("recall", _cmd_recall, env_parser).add_argument(
        "files", nargs="+", metavar="file"
    )
    add_command("describe", _cmd_describe, env_parser)
    add_command("compact", _cmd_compact, env_parser)
    add_command("erase", _cmd_erase, env_parser)
    add_command("sql", _cmd_sql, env_parser).add_argument("query")
    add_command("jobs", _cmd_jobs)
    job_parser = add_command("job", _cmd_job)
    job_parser.add_argument("name", choices=JOBS, metavar="name")
    job_parser.add_argument(
        "--data-dir", required=True, help="the folder of exported Parquet tables"
    )
    job_parser.add_argument(
        "--output", help="a new folder for the result; by default it is shown"
    )
    return parser
