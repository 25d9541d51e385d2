"""Graph algorithms that handle any depth in a logarithmic number of iterations.

Each iteration is staged in the shared scratch directory. This truncates the lineage, tolerates executor loss,
and gives each join two plain scans, so Spark can detect and split skew when one node has a third of the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from feedloom.workspace import Scratch

_N_SALT_BUCKETS = 1_024


def find_roots(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` by following ``parent`` pointers.

    Nodes must be unique, and each parent must be null or an existing node. Nodes whose path enters a cycle
    get a null root and depth.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's own, doubling the distance.
    Each iteration resolves at least one acyclic path if any remain, so no progress means only cycles are left.
    """
    initial_walks = edges.selectExpr(
        "node",
        "nvl(parent, node) AS root",
        "bigint(parent IS NOT NULL) AS depth",
        "parent IS NULL AS ended",
    )
    frontier, n_unresolved = _stage_walks(initial_walks, scratch)
    walks, prev_n_unresolved = frontier, None
    while n_unresolved and n_unresolved != prev_n_unresolved:
        ancestors = walks.toDF("root", "next_root", "next_depth", "next_ended")
        next_walks = frontier.filter("NOT ended").join(ancestors, "root")
        next_walks = next_walks.selectExpr(
            "node",
            "next_root AS root",
            "depth + next_depth AS depth",
            "next_ended AS ended",
        )
        prev_n_unresolved = n_unresolved
        frontier, n_unresolved = _stage_walks(next_walks, scratch)
        walks = walks.filter("ended").union(frontier)
    return walks.selectExpr(
        "node", "if(ended, root, NULL) AS root", "int(if(ended, depth, NULL)) AS depth"
    )


def _stage_walks(walks: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    observation = Observation()
    staged_df = scratch.stage(
        walks.observe(observation, expr("count_if(NOT ended) AS n_open")), "walks"
    )
    return staged_df, observation.get["n_open"]


def edges_by_shared_value(members: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` connecting all nodes with the same ``value``, one per member rather than per pair.

    The nodes of each value are salted into buckets. Each node links to the minimum node in its bucket, and
    each bucket minimum links to the overall minimum for that value.
    """
    salted_df = (
        members.select("value", "node")
        .distinct()
        .withColumn("salt", pmod(xxhash64("node"), lit(_N_SALT_BUCKETS)))
    )
    bucket_min_df = salted_df.withColumn(
        "head", F.min("node").over(Window.partitionBy("value", "salt"))
    )
    # A value's bucket minimums share one unsalted partition; other nodes keep their salt and bucket minimum.
    merge_window = Window.partitionBy("value", expr("if(node = head, NULL, salt)"))
    return bucket_min_df.select(
        col("node").alias("a"), F.min("head").over(merge_window).alias("b")
    ).filter("a != b")


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with its connected ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration draws a new pseudo-random order
    and merges every node into the first among itself and its neighbours. This shrinks any graph, including long
    chains, by a constant factor. The merges are then replayed in reverse to assign labels. The first iteration
    uses the natural node order, so a star centred on its smallest node collapses in one step.
    """
    edges, n_edges = _stage_edges(edges, scratch)
    mappings = []
    while n_edges:
        neighbours = edges.selectExpr(
            "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
        )
        candidates = neighbours.select(
            "node", explode(array("node", "other")).alias("option")
        )
        representative = (
            min_by("option", xxhash64(lit(len(mappings)), "option"))
            if mappings
            else F.min("option")
        )
        mapping = scratch.stage(
            candidates.groupBy("node").agg(representative.alias("component")), "merges"
        )
        mappings.append(mapping)
        relabelled_edges = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        edges, n_edges = _stage_edges(
            relabelled_edges.selectExpr("new_a AS a", "new_b AS b"), scratch
        )

    labels = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        next_labels = labels.toDF("component", "merged_into")
        labels = mapping.join(next_labels, "component", "left").selectExpr(
            "node", "nvl(merged_into, component) AS component"
        )
    return labels


def _stage_edges(edges: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    observation = Observation()
    distinct_edges = (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    staged_df = scratch.stage(
        distinct_edges.observe(observation, count("*").alias("n_edges")), "edges"
    )
    return staged_df, observation.get["n_edges"]
