"""Unsupervised anomaly detection that scores payments by their distance from a baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    hypot,
    lit,
    percentile_approx,
    stddev_pop,
)

from tallyhouse.operators.ordered import OrderedGroups, running_sum
from tallyhouse.plans.fraud.rules import compute_amount_baselines, with_robust_z
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

AMOUNT_BASELINES_TABLE = "anomaly_amount_norms"
VELOCITY_BASELINES_TABLE = "anomaly_pace_norms"
REVIEW_PERCENT = 2

_PERCENTILE_ACCURACY = 1000


def fit_baselines(warehouse: Warehouse, features: DataFrame) -> None:
    """Compute and save the per-currency amount baselines and the velocity surge baseline."""
    warehouse.table(AMOUNT_BASELINES_TABLE).overwrite(
        compute_amount_baselines(features)
    )
    surge_stats = features.agg(
        avg("surge").alias("mean"), stddev_pop("surge").alias("deviation")
    )
    warehouse.table(VELOCITY_BASELINES_TABLE).overwrite(surge_stats)


def score(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Score each payment by the Euclidean norm of its amount and surge z-scores.

    Negative z-scores are clipped to zero because low amounts and low velocity are not suspicious.
    """
    mean, stddev = warehouse.read(VELOCITY_BASELINES_TABLE).first()
    surge_z = (col("surge") - mean) / stddev if stddev else lit(0.0)
    distance = hypot(_clip_at_zero(col("robust_z")), _clip_at_zero(surge_z))
    return with_robust_z(features, warehouse.read(AMOUNT_BASELINES_TABLE)).select(
        "transaction_id", "customer_id", distance.alias("anomaly_score")
    )


def mark_for_review(scores: DataFrame, percent: int = REVIEW_PERCENT) -> DataFrame:
    """Set `for_review` on exactly the top `percent` (rounded up), breaking ties by smallest id.

    An approximate percentile, lowered by more than its error bound, excludes most rows from ranking.
    """
    scores = materialize(scores)
    cutoff_quantile = max(0.0, 1 - percent / 100 - 2 / _PERCENTILE_ACCURACY)
    row_count, cutoff_score = scores.agg(
        count("*"),
        percentile_approx("anomaly_score", cutoff_quantile, _PERCENTILE_ACCURACY),
    ).first()
    review_count = -(-row_count * percent // 100)
    is_candidate = col("anomaly_score") >= (cutoff_score or 0.0)
    candidates = scores.filter(is_candidate).withColumn(
        "_negated", -col("anomaly_score")
    )
    ranked = OrderedGroups.plan(candidates, [], ["_negated", "transaction_id"]).before(
        candidates, _ahead=running_sum(lit(1))
    )
    return ranked.select(
        *scores.columns, (col("_ahead") < review_count).alias("for_review")
    ).union(scores.filter(~is_candidate).withColumn("for_review", lit(False)))


def _clip_at_zero(z_score: Column) -> Column:
    return greatest(z_score, lit(0.0))
