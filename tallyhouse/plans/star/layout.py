"""Benchmark queries that measure the benefit of clustering the fact table by day and merchant."""

import time
from collections.abc import Mapping
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, struct

from tallyhouse.functions.metrics import safe_divide
from tallyhouse.operators.joins import union_all

BenchmarkQuery = Mapping[str, tuple[object, object]]

# Representative queries, each defined by inclusive (lower, upper) bounds per column.
BENCHMARK_QUERIES: Mapping[str, BenchmarkQuery] = {
    "all": {},
    "week": {"date_key": (20251201, 20251207)},
    "merchant": {"merchant_id": ("M-00002", "M-00002")},
    "merchant_week": {
        "date_key": (20251201, 20251207),
        "merchant_id": ("M-00001", "M-00001"),
    },
}

# Maps report metric names to Spark's Parquet scan metric names.
_SCAN_METRICS = {"files": "numFiles", "bytes": "filesSize", "rows": "numOutputRows"}


def run_benchmark_queries(
    facts: DataFrame, queries: Mapping[str, BenchmarkQuery] = BENCHMARK_QUERIES
) -> DataFrame:
    """Return the row count, customer version match count and total amount per query and currency.

    Each query runs as a separate scan, so data skipping applies to each independently.
    """
    return union_all(
        _apply_query(facts, query)
        .groupBy(lit(name).alias("probe"), "currency")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("version_match") == "exact").alias("n_matched"),
            F.sum("amount").alias("total_amount"),
        )
        for name, query in queries.items()
    )


def compare_layouts(
    baseline: DataFrame,
    clustered: DataFrame,
    queries: Mapping[str, BenchmarkQuery] = BENCHMARK_QUERIES,
    repeats: int = 3,
) -> DataFrame:
    """Return each query's measured scan cost in both layouts, and the fraction saved.

    `files` and `bytes` are the count and size of the files opened. `rows` counts the rows decoded
    after skipping row groups and pages. `seconds` is the median of interleaved runs.
    """
    report = []
    for name, query in queries.items():
        runs = [
            _measure_scan(facts, query) for facts in (baseline, clustered) * repeats
        ]
        fields = [lit(name).alias("probe")]
        for metric in (*_SCAN_METRICS, "seconds"):
            dtype = "double" if metric == "seconds" else "long"
            before, after = (
                lit(median(run[metric] for run in runs[offset::2])).cast(dtype)
                for offset in (0, 1)
            )
            savings = (1 - safe_divide(after, before)).alias(f"share_of_{metric}_saved")
            fields += [
                before.alias(f"plain_{metric}"),
                after.alias(f"clustered_{metric}"),
                savings,
            ]
        report.append(struct(*fields))
    return baseline.sparkSession.tvf.inline(array(*report))


def _apply_query(facts: DataFrame, query: BenchmarkQuery) -> DataFrame:
    for column, (low, high) in query.items():
        facts = facts.filter(col(column).between(low, high))
    return facts.select("currency", "version_match", "amount")


def _measure_scan(facts: DataFrame, query: BenchmarkQuery) -> dict[str, float]:
    """Time a scan and read its metrics from the JVM plan, since PySpark doesn't expose them."""
    execution = _apply_query(facts, query)._jdf.queryExecution()
    start_time = time.perf_counter()
    execution.toRdd().count()
    seconds = time.perf_counter() - start_time
    metrics = execution.executedPlan().collectLeaves().head().metrics()
    counts = {
        metric: metrics.apply(spark_name).value() if metrics.contains(spark_name) else 0
        for metric, spark_name in _SCAN_METRICS.items()
    }
    return {**counts, "seconds": seconds}
