"""Behavioural customer segmentation using k-means."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, struct

FEATURES = ("log_payments", "log_basket", "failure_rate")
NUM_SEGMENTS = 4


def build_customer_features(
    customer_360: DataFrame, currency: str = "EUR"
) -> DataFrame:
    """Compute `FEATURES` for current customers with a successful payment in `currency`."""
    return customer_360.filter(
        (col("currency") == currency) & (col("nb_success") > 0)
    ).select(
        "customer_id",
        log("nb_transactions").alias("log_payments"),
        log("avg_basket").alias("log_basket"),
        "failure_rate",
    )


def fit_segmentation_model(
    customers: DataFrame, num_segments: int = NUM_SEGMENTS
) -> PipelineModel:
    """Fit a k-means pipeline, standardizing the features so that they have equal weight.

    Returns a model with no stages if there are fewer than two distinct feature vectors.
    """
    features = struct(*FEATURES)
    (has_variance,) = customers.agg(F.min(features) != F.max(features)).first()
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
        KMeans(k=num_segments, predictionCol="segment", maxIter=50, tol=0.01, seed=0),
    ]
    return Pipeline(stages=stages if has_variance else []).fit(customers)


def assign_segments(customers: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the `segment` with the nearest centroid, or 0 if the model has no stages."""
    segment = col("segment") if model.stages else lit(0)
    return model.transform(customers).select(
        *customers.columns, segment.alias("segment")
    )
