"""Supervised classifier for the low-velocity or low-amount fraud that the rules miss."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asinh, coalesce, col, floor, lit, log

from tallyhouse.functions.metrics import is_success
from tallyhouse.plans.fraud.features import VELOCITY_WINDOWS, with_velocity_features
from tallyhouse.plans.fraud.rules import compute_amount_baselines, with_robust_z
from tallyhouse.sources.scratch import materialize

FEATURES = (*VELOCITY_WINDOWS, "surge", "robust_z", "succeeded")

_LEVELS_PER_UNIT = 6
_QUANTILE_BINS = 64
_EXAMPLES_PER_TASK = 20_000


def build_features(payments: DataFrame) -> DataFrame:
    """Return each payment's id, timestamp and `FEATURES`, discretized on a log scale.

    The scale is unbounded, so very different values stay distinct until the random forest bins them.
    """

    def discretize(value: Column) -> Column:
        return floor(coalesce(value, lit(0)) * _LEVELS_PER_UNIT)

    return with_velocity_features(
        with_robust_z(payments, compute_amount_baselines(payments))
    ).select(
        "transaction_id",
        "event_ts",
        *(discretize(log(name)).alias(name) for name in VELOCITY_WINDOWS),
        discretize(col("surge")).alias("surge"),
        discretize(4 * asinh(col("robust_z") / 4)).alias("robust_z"),
        is_success().cast("int").alias("succeeded"),
    )


def with_label(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `is_fraud`. Payments missing from `labels` are treated as legitimate."""
    frauds = labels.select("transaction_id", lit(True).alias("is_fraud"))
    return features.join(frauds, "transaction_id", "left").fillna({"is_fraud": False})


def train(training_data: DataFrame, model_path: str) -> None:
    """Fit a random forest on all labelled payments and save it.

    Payments with identical features and label are aggregated into one weighted example, so the
    table that training repeatedly scans barely grows with the data. If only one class is present,
    an empty model is saved.
    """
    label = col("is_fraud").cast("double").alias("label")
    examples = materialize(training_data.groupBy(*FEATURES, label).count())
    class_sizes = dict(examples.groupBy("label").count().collect())
    stages = []
    if len(class_sizes) == 2:
        stages = [
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            RandomForestClassifier(
                weightCol="count",
                numTrees=24,
                maxDepth=7,
                maxBins=_QUANTILE_BINS,
                bootstrap=False,
                seed=0,
            ),
        ]
    # Deterministic partitioning and sort order make training reproducible.
    partitioned = examples.repartition(
        1 + sum(class_sizes.values()) // _EXAMPLES_PER_TASK, *FEATURES
    )
    Pipeline(stages=stages).fit(
        partitioned.sortWithinPartitions(*FEATURES, "label")
    ).save(model_path)


def score(features: DataFrame, model_path: str) -> DataFrame:
    """Add `fraud_score`, the saved model's fraud probability, or 0 if the model is empty."""
    model = PipelineModel.load(model_path)
    probability = vector_to_array(col("probability"))[1] if model.stages else lit(0.0)
    return model.transform(features).select(
        *features.columns, probability.alias("fraud_score")
    )
