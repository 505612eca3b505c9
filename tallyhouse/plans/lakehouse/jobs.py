"""Jobs that run the end-to-end pipeline on the archived landing files."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.operators.joins import union_all
from tallyhouse.plans.bronze.ingest import ingest_all, load_export
from tallyhouse.plans.bronze.jobs import RESUME_AT
from tallyhouse.plans.fraud.monitoring import get_alert_changes
from tallyhouse.plans.fraud.refresh import DASHBOARD, TRIGGER, AlertConfig
from tallyhouse.plans.fraud.rules import ALERTS
from tallyhouse.plans.gold import figures
from tallyhouse.plans.gold.refresh import refresh_customer_360, refresh_gold
from tallyhouse.plans.lakehouse import pipeline
from tallyhouse.plans.lakehouse.audit import audit
from tallyhouse.plans.lakehouse.dictionary import build_data_dictionary
from tallyhouse.plans.lakehouse.pipeline import PipelineOptions
from tallyhouse.plans.privacy.erasure import erase_closed_customers, with_erased_flag
from tallyhouse.plans.quality.controls import QualityControls, refresh_file_outcomes
from tallyhouse.plans.quality.gate import evaluate_files
from tallyhouse.plans.quality.recall import compute_merchant_corrections, recall_files
from tallyhouse.plans.silver.customers import HISTORY, refresh_customers
from tallyhouse.plans.silver.layer import bootstrap_from_export
from tallyhouse.plans.silver.payments import refresh_payments
from tallyhouse.plans.star.facts import FACTS, build_load_report
from tallyhouse.session import run_together
from tallyhouse.sources.feeds import CUSTOMERS, FEEDS, TRANSACTIONS, read_landing_lines
from tallyhouse.sources.replay import LandingReplay, restore_landing
from tallyhouse.sources.scratch import new_folder
from tallyhouse.sources.summaries import SummaryCache
from tallyhouse.sources.warehouse import Warehouse


def lakehouse_run(
    spark: SparkSession, data_dir: str, environment: str = "dev"
) -> DataFrame:
    """Bootstrap Bronze from the exports, run the pipeline on the new files, and list the tables.

    Each table is read back for its row count and revenue in euros, so the layers can be reconciled.
    """
    return pipeline.summarize_tables(_run_pipeline_once(spark, data_dir, environment))


def lakehouse_restart(
    spark: SparkSession, data_dir: str, resume_at: datetime = RESUME_AT
) -> DataFrame:
    """Simulate recovery from a run interrupted between layers, and return the daily KPIs.

    The first run processes the files landed before `resume_at`. The second stops after the Silver
    payments. The third completes the remaining work using only the stored state.
    """
    root = new_folder(spark, "lakehouse")
    replay = LandingReplay(read_landing_lines(spark, data_dir), [resume_at])
    warehouse = pipeline.run(spark, replay.deliver(), root)
    ingest_all(warehouse, replay.deliver())
    refresh_payments(warehouse)
    return pipeline.run(spark, replay.landing_dir, root).read(figures.DAILY_KPIS)


def lakehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data dictionary after a run, with each column's completeness and PII flag.

    Descriptions are stored with their tables, so the dictionary cannot drift out of sync with them.
    """
    return build_data_dictionary(_run_pipeline_once(spark, data_dir))


def lakehouse_quality_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run twice with all quality controls enabled, and report row outcomes per payment file.

    A payment to a late-arriving merchant is quarantined, then released once the merchant is known.
    """
    options = PipelineOptions(
        QualityControls(gate=True, strict=True, replay=True, expectations=True)
    )
    warehouse = pipeline.run_on_warehouse(
        *_prepare_incremental_run(spark, data_dir, options), options
    )
    return refresh_file_outcomes(warehouse).read().orderBy("_source_file")


def lakehouse_star_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new files into the star schema, and return every fact with its load outcome.

    New facts are appended. A day is rewritten only if one of its facts has a changed dimension key.
    """
    options = PipelineOptions(star=True)
    warehouse, landing_dir = _prepare_incremental_run(spark, data_dir, options)
    previous_facts = warehouse.read(FACTS)
    return build_load_report(
        pipeline.run_on_warehouse(warehouse, landing_dir, options), previous_facts
    )


def lakehouse_fraud_run(
    spark: SparkSession, data_dir: str, alerting: AlertConfig = AlertConfig()
) -> DataFrame:
    """Refresh the stored fraud tables from new files, and return the changes per day and rule.

    Late-arriving payments can complete earlier bursts, and updated baselines can raise or retract
    alerts retroactively.
    """
    options = PipelineOptions(alerting=alerting)
    warehouse, landing_dir = _prepare_incremental_run(spark, data_dir, options)
    previous_state = warehouse.read(ALERTS), warehouse.read(TRIGGER)
    pipeline.run_on_warehouse(warehouse, landing_dir, options)
    return get_alert_changes(
        *previous_state, *map(warehouse.read, (ALERTS, TRIGGER, DASHBOARD))
    )


def lakehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit an environment when new files have landed, and again after each layer processes them.

    The checks that fail at each stage show the run's progress; all must pass after Gold.
    """
    warehouse, landing_dir = _prepare_incremental_run(spark, data_dir)
    summaries = SummaryCache()

    def audit_stage(stage: str) -> DataFrame:
        results = audit(warehouse, landing_dir, summaries=summaries)
        return results.select(lit(stage).alias("stage"), "*")

    reports = [audit_stage("landed")]
    ingest_all(warehouse, landing_dir)
    reports.append(audit_stage("bronze"))
    pipeline.refresh_silver(warehouse)
    reports.append(audit_stage("silver"))
    refresh_gold(warehouse)
    return union_all([*reports, audit_stage("gold")])


def lakehouse_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts' PII from all tables, process new files, then erase again.

    Returns the customer history. The intermediate run neither merges nor restores an erased
    version, even if its account reopens.
    """
    options = PipelineOptions(customer_marts=True)
    warehouse, landing_dir = _prepare_incremental_run(spark, data_dir, options)
    erase_closed_customers(warehouse)
    erase_closed_customers(pipeline.run_on_warehouse(warehouse, landing_dir, options))
    return with_erased_flag(
        warehouse.read(HISTORY), warehouse.read(CUSTOMERS.bronze_table)
    )


def customer_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate fields added in new customer files to the history and the customer view.

    Returns their values per version, alongside the current values in the view.
    """
    warehouse = Warehouse.fresh(spark)
    landing_dir = bootstrap_from_export(warehouse, data_dir, TRANSACTIONS, CUSTOMERS)
    refresh_customer_360(warehouse)
    ingest_all(warehouse, landing_dir, [CUSTOMERS])
    history = refresh_customers(warehouse, carry_new_fields=True)
    return figures.compare_added_attributes(
        history.read(), refresh_customer_360(warehouse).read()
    )


def source_file_recall(
    spark: SparkSession, data_dir: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Recall published payment files, and return the correction per merchant and currency.

    `files` defaults to the files that the quality gate would have withheld.
    """
    warehouse = _publish_export(spark, data_dir)
    previous_metrics = warehouse.read(figures.MERCHANT_PERFORMANCE)
    should_recall = (
        col("held") if files is None else col("_source_file").isin(list(files))
    )
    files_to_recall = evaluate_files(warehouse.read(TRANSACTIONS.bronze_table)).filter(
        should_recall
    )
    recall_result = recall_files(warehouse, files_to_recall)
    return compute_merchant_corrections(
        *recall_result, previous_metrics, warehouse.read(figures.MERCHANT_PERFORMANCE)
    )


def _run_pipeline_once(
    spark: SparkSession, data_dir: str, environment: str = "dev"
) -> Warehouse:
    root = new_folder(spark, "lakehouse")
    landing_dir, _ = run_together(
        spark,
        lambda: restore_landing(spark, data_dir),
        lambda: load_export(
            pipeline.open_environment(spark, root, environment), data_dir, *FEEDS
        ),
    )
    return pipeline.run(spark, landing_dir, root, environment)


def _publish_export(
    spark: SparkSession, data_dir: str, options: PipelineOptions = PipelineOptions()
) -> Warehouse:
    warehouse = Warehouse.fresh(spark)
    load_export(warehouse, data_dir, *FEEDS)
    return pipeline.publish(warehouse, options)


def _prepare_incremental_run(
    spark: SparkSession, data_dir: str, options: PipelineOptions = PipelineOptions()
) -> list:
    """Return a warehouse built from the exports and a landing folder of unprocessed files."""
    return run_together(
        spark,
        lambda: _publish_export(spark, data_dir, options),
        lambda: restore_landing(spark, data_dir),
    )
