"""Tests for union-find connected components on DataFrames."""

import random

from fieldpace.llm.union_find import find_connected_components
from fieldpace.storage import Scratch
from tests.support.tables import collect_tuples


def test_finds_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 200)),
        (300, 300),
    ]
    with Scratch(spark) as scratch:
        roots = find_connected_components(
            spark.createDataFrame(edges, "item long, other long"), scratch
        )
        assert collect_tuples(roots) == [(node, 0) for node in range(1, 60)] + [
            (node, 100) for node in range(101, 201)
        ]
