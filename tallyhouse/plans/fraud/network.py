"""Graph-based fraud analysis of the links between customers, merchants and phone numbers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    regexp_replace,
    split,
    when,
)

from tallyhouse.functions.metrics import is_success
from tallyhouse.operators.graph import connected_components, personalized_page_rank
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize

MIN_LINK_PAYMENTS = 3
MIN_PHONE_DIGITS = 8
PROPAGATION_STEPS = 10
DAMPING = 0.85


def find_fraud_rings(
    bursts: DataFrame, min_payments: int = MIN_LINK_PAYMENTS
) -> DataFrame:
    """Find connected components of customers and merchants linked by repeated burst payments.

    `ring_id` is the smallest customer id in the component.
    """
    edges = _payment_edges(bursts).filter(col("weight") >= min_payments)
    members = materialize(
        connected_components(edges).select(*_split_node_id("member"), "component")
    )
    is_customer = col("member_type") == "customer"
    ring_stats = members.groupBy("component").agg(
        F.min(when(is_customer, col("member_id"))).alias("ring_id"),
        count_if(is_customer).alias("n_customers"),
        count_if(~is_customer).alias("n_merchants"),
    )
    return lookup(members, ring_stats, ["component"]).drop("component")


def group_by_shared_phone(history: DataFrame) -> DataFrame:
    """Group customers linked, directly or transitively, by any current or past phone number.

    Accounts sharing a number are each linked to one representative, so the edge count is linear
    rather than quadratic in the number of accounts. `group_id` is the group's smallest customer id.
    """
    normalized_phone = regexp_replace("phone", "[^0-9]", "").alias("number")
    phones = history.select("customer_id", normalized_phone).filter(
        length("number") >= MIN_PHONE_DIGITS
    )
    representatives = phones.groupBy("number").agg(F.min("customer_id").alias("target"))
    edges = lookup(phones, representatives, ["number"]).withColumnRenamed(
        "customer_id", "source"
    )
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "customer_id")
    )
    groups = components.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), count("*").alias("group_size")
    )
    return (
        history.select("customer_id")
        .distinct()
        .join(lookup(components, groups, ["component"]), "customer_id", "left")
        .select(
            "customer_id",
            coalesce("group_id", "customer_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def propagate_risk(
    alerts: DataFrame,
    payments: DataFrame,
    steps: int = PROPAGATION_STEPS,
    damping: float = DAMPING,
) -> DataFrame:
    """Score customer and merchant risk with personalized PageRank seeded from alerted customers."""
    alerted_nodes = materialize(
        alerts.select(_node_id("customer").alias("node")).distinct()
    )
    seeds = alerted_nodes.withColumn("base", lit(1 / max(alerted_nodes.count(), 1)))
    edges = _payment_edges(payments.filter(is_success()))
    scores = personalized_page_rank(edges, seeds, steps, damping)
    return scores.select(*_split_node_id("node"), col("score").alias("risk"))


def _payment_edges(payments: DataFrame) -> DataFrame:
    pairs = payments.groupBy(
        _node_id("customer").alias("source"), _node_id("merchant").alias("target")
    )
    return pairs.agg(count("*").alias("weight"))


def _node_id(node_type: str) -> Column:
    """Prefix the id with its node type, since customer and merchant ids can collide."""
    return concat(lit(f"{node_type}:"), col(f"{node_type}_id"))


def _split_node_id(prefix: str) -> list[Column]:
    parts = split("node", ":", 2)
    return [parts[0].alias(f"{prefix}_type"), parts[1].alias(f"{prefix}_id")]
