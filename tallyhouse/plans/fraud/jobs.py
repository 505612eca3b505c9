"""Jobs for fraud detection, scoring and evaluation."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.functions.metrics import is_success
from tallyhouse.plans.fraud import (
    anomalies,
    classifier,
    evaluation,
    features,
    monitoring,
    network,
)
from tallyhouse.plans.fraud.rules import (
    ALERT_DETAILS,
    ALERTS,
    BigAmountRule,
    BurstRule,
    build_alerts,
)
from tallyhouse.plans.silver.customers import customer_history
from tallyhouse.plans.silver.merchants import latest_merchants
from tallyhouse.plans.silver.payments import read_payments
from tallyhouse.sources.feeds import (
    CUSTOMERS,
    MERCHANTS,
    TRANSACTIONS,
    read_fraud_labels,
)
from tallyhouse.sources.scratch import materialize, new_folder
from tallyhouse.sources.warehouse import Warehouse, store_result

TRAINING_CUTOFF = datetime(2025, 12, 22, tzinfo=UTC)


def fraud_burst(
    spark: SparkSession, data_dir: str, rule: BurstRule = BurstRule()
) -> DataFrame:
    """Flag bursts of ten or more successful payments by one customer within two minutes.

    A burst suggests a compromised account is being drained. All its payments are flagged, including
    those made before the threshold was reached.
    """
    flagged = rule.flag(_materialize_payments(spark, data_dir))
    return flagged.select(
        "transaction_id", "customer_id", "merchant_id", "event_ts", "n_burst"
    )


def fraud_big_amount(
    spark: SparkSession, data_dir: str, rule: BigAmountRule = BigAmountRule()
) -> DataFrame:
    """Flag successful payments with an amount above 2000 and a robust z-score above 4.

    Baselines are per currency, since a typical amount in one currency can be an outlier in another.
    """
    flagged = rule.flag(_materialize_payments(spark, data_dir))
    return flagged.select(
        "transaction_id", "customer_id", "currency", "amount", "robust_z"
    )


def fraud_alerts(
    spark: SparkSession,
    data_dir: str,
    burst_rule: BurstRule = BurstRule(),
    big_amount_rule: BigAmountRule = BigAmountRule(),
) -> DataFrame:
    """Write and return the alerts from both rules, one row per payment and rule.

    `score` is the burst size or the robust z-score of the amount, depending on the rule.
    """
    return store_result(
        ALERTS,
        build_alerts(
            _materialize_payments(spark, data_dir), burst_rule, big_amount_rule
        ),
    )


def fraud_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against confirmed fraud, per rule and for both combined.

    Labels are used only for evaluation; alerts are generated without them.
    """
    payments = _materialize_payments(spark, data_dir)
    return evaluation.evaluate_rules(
        build_alerts(payments), read_fraud_labels(spark, data_dir), payments
    )


def fraud_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the false negatives and whether the data or the thresholds caused each one.

    Rule tuning cannot catch a fraudulent payment that never reached Silver.
    """
    payments = _materialize_payments(spark, data_dir)
    bronze = TRANSACTIONS.read(spark, data_dir)
    labels = read_fraud_labels(spark, data_dir)
    return evaluation.find_false_negatives(
        build_alerts(payments), labels, payments, bronze
    )


def fraud_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the burst rule over a grid of windows and minimum counts to tune its thresholds.

    Returns precision, recall and F1 against the confirmed bursts for each combination.
    """
    labels = read_fraud_labels(spark, data_dir)
    return evaluation.sweep_burst_rule(_materialize_payments(spark, data_dir), labels)


def fraud_alert_trigger(
    spark: SparkSession,
    data_dir: str,
    per_thousand: float = monitoring.NOTIFY_THRESHOLD_PER_THOUSAND,
) -> DataFrame:
    """Return the days and rules whose alert rate exceeds the notification threshold.

    The threshold is relative to daily payment volume, so high volume alone does not trigger it.
    """
    payments = _materialize_payments(spark, data_dir)
    return monitoring.days_to_notify(build_alerts(payments), payments, per_thousand)


def fraud_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerted payments and amount at risk by week, merchant category and currency.

    Groups without alerts are included so that risk shares can be compared. A payment flagged by
    both rules is counted once.
    """
    payments = _materialize_payments(spark, data_dir)
    merchants = latest_merchants(MERCHANTS.read(spark, data_dir))
    return monitoring.money_at_risk(
        materialize(build_alerts(payments)), payments, merchants
    )


def fraud_burst_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize burst alerts into cases for investigation.

    A gap of more than two minutes between a customer's alerts starts a new case.
    """
    return monitoring.sessionize_bursts(materialize(fraud_burst(spark, data_dir)))


def fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time features for each payment from the customer's earlier payments.

    There is no lookahead, so a rule or model built on them sees the same values on live payments.
    """
    return features.build_point_in_time_features(_materialize_payments(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges repeated within a minute under a new id, which deduplication misses.

    Each references the previous payment with the same customer, merchant, amount and currency.
    """
    return features.find_duplicate_charges(_materialize_payments(spark, data_dir))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fraud rings of customers and merchants connected by burst payments.

    Accounts with bursts at the same merchants may be controlled by one actor and should be
    investigated together.
    """
    return network.find_fraud_rings(fraud_burst(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts that have ever shared a phone number.

    This finds a suspect's other accounts, including closed ones, without exposing phone numbers.
    """
    history = customer_history(CUSTOMERS.read(spark, data_dir))
    return network.group_by_shared_phone(
        materialize(history.select("customer_id", "phone"))
    )


def fraud_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers and merchants by their proximity to alerted customers.

    Uses personalized PageRank on the payment graph. Scores sum to 1 if there are any alerts.
    """
    payments = _materialize_payments(spark, data_dir)
    return network.propagate_risk(build_alerts(payments), payments)


def fraud_model(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a classifier on payments before `train_until`, save it, and score the remaining ones.

    The model catches fraud below the rules' velocity and amount thresholds. `is_fraud` is joined
    only after scoring, for evaluation.
    """
    payment_features = materialize(
        classifier.build_features(_materialize_payments(spark, data_dir))
    )
    labels = read_fraud_labels(spark, data_dir)
    is_training = col("event_ts") < train_until
    model_path = new_folder(spark, "fraud-model")
    classifier.train(
        classifier.with_label(payment_features.filter(is_training), labels), model_path
    )
    scored = classifier.score(payment_features.filter(~is_training), model_path)
    return classifier.with_label(scored, labels).select(
        "transaction_id", "is_fraud", "fraud_score"
    )


def fraud_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for successful payments and flag the top 2% for review.

    Scoring is unsupervised, so it works before any fraud has been confirmed.
    """
    payment_features = materialize(
        features.with_velocity_features(
            _materialize_payments(spark, data_dir).filter(is_success())
        )
    )
    warehouse = Warehouse.fresh(spark)
    anomalies.fit_baselines(warehouse, payment_features)
    return anomalies.mark_for_review(anomalies.score(warehouse, payment_features))


def _materialize_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the cleaned payments, since every job here reads them more than once."""
    payments = read_payments(spark, data_dir)
    return materialize(payments.select("transaction_id", *ALERT_DETAILS, "status"))
