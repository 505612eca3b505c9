"""Registry of runnable jobs, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.analytics import jobs as analytics
from tallyhouse.plans.bronze import jobs as bronze
from tallyhouse.plans.fraud import jobs as fraud
from tallyhouse.plans.gold import jobs as gold
from tallyhouse.plans.lakehouse import jobs as lakehouse
from tallyhouse.plans.privacy import jobs as privacy
from tallyhouse.plans.profiling import jobs as profiling
from tallyhouse.plans.quality import jobs as quality
from tallyhouse.plans.silver import jobs as silver
from tallyhouse.plans.star import jobs as star
from tallyhouse.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]

_LAYER_MODULES = (lakehouse, streaming, bronze, silver, gold, star)
_DOMAIN_MODULES = (fraud, quality, privacy, analytics, profiling)

JOBS: dict[str, Job] = {
    name: function
    for module in (*_LAYER_MODULES, *_DOMAIN_MODULES)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
