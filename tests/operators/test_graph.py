import random
from collections import defaultdict

import numpy as np
import pytest

from tallyhouse.operators.graph import connected_components, personalized_page_rank
from tests.rows import create_df, values


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(8).sample(range(60), 60)
    edges = [*zip(chain, chain[1:]), *((100, leaf) for leaf in range(101, 160))]
    edges += [(200, 201), (201, 200), (200, 200), (300, 300)]
    nodes_by_component = defaultdict(set)
    components_df = connected_components(
        create_df(spark, "source int, target int", edges)
    )
    for node, component in values(components_df, "node", "component"):
        nodes_by_component[component].add(node)
    assert list(nodes_by_component.values()) == [
        set(chain),
        set(range(100, 160)),
        {200, 201},
    ]


def test_graph_without_edges_has_no_components(spark):
    assert connected_components(
        create_df(spark, "source int, target int", [])
    ).isEmpty()


def test_page_rank_matches_power_iteration(either_spark):
    rng = random.Random(9)
    edges = [(0, leaf, rng.randrange(1, 5)) for leaf in range(1, 30)]
    edges += [(node, node + 1, 1) for node in range(25, 45)] + [(46, 47, 2)]
    weights = np.zeros((48, 48))
    personalization = np.zeros(48)
    for source, target, weight in edges:
        weights[source, target] = weights[target, source] = weight
    personalization[[3, 28]] = 0.5
    expected = personalization
    for _ in range(7):
        expected = 0.2 * personalization + 0.8 * weights @ (
            expected / weights.sum(axis=0)
        )

    ranks_df = personalized_page_rank(
        create_df(either_spark, "source int, target int, weight long", edges),
        create_df(either_spark, "node int, base double", [(3, 0.5), (28, 0.5)]),
        steps=7,
        damping=0.8,
    )
    assert dict(values(ranks_df)) == pytest.approx(dict(enumerate(expected)))
