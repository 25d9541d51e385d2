from __future__ import annotations

import random

from feedloom.bounded import create_small_df
from feedloom.operators.graph import (
    connected_components,
    edges_by_shared_value,
    find_roots,
)
from feedloom.workspace import Scratch
from tests.brute_force import group_by
from tests.support import assert_same_rows, collect_rows


def test_find_roots_handles_long_chain_and_cycles(spark):
    chain = [(node, node - 1 if node else None) for node in range(300)]
    cycles = [
        (1000, 1000),
        (1001, 1002),
        (1002, 1003),
        (1003, 1001),
        (1004, 1003),
        (1005, 1006),
        (1006, 1005),
    ]
    with Scratch(spark) as scratch:
        roots_df = find_roots(
            create_small_df(spark, chain + cycles, "node bigint, parent bigint"),
            scratch,
        )
        assert_same_rows(
            roots_df,
            [(node, 0, node) for node, _ in chain]
            + [(node, None, None) for node, _ in cycles],
        )


def test_edge_count_is_linear_in_nodes_sharing_a_value(spark):
    members = spark.range(5_000).selectExpr("id AS node", "'shared' AS value")
    assert edges_by_shared_value(members).count() == 4_999


def test_connected_components_finds_random_chain_star_and_pair(spark):
    chain = random.Random(0).sample(range(200), 200)
    star = range(1_000, 4_000)
    members = [
        (node, f"link {i + offset}")
        for i, node in enumerate(chain)
        for offset in (0, 1)
    ]
    members += [(node, "hub") for node in star] + [
        (-1, "pair"),
        (-2, "pair"),
        (-2, "pair"),
        (-3, "alone"),
    ]
    with Scratch(spark) as scratch:
        edges = edges_by_shared_value(
            create_small_df(spark, members, "node bigint, value string")
        )
        components = group_by(
            collect_rows(connected_components(edges, scratch)), lambda row: row[1]
        ).values()
    assert sorted(sorted(node for node, _ in rows) for rows in components) == [
        [-2, -1],
        sorted(chain),
        list(star),
    ]
