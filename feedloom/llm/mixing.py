"""Weighted source mixing with a cap on epochs per source, in pure Spark SQL.

:func:`plan_mix` uses document sizes to build a plan with one row per source. :func:`with_copy_counts` and
:func:`apply_mix` then sample each document using that row and a hash of its id, so texts aren't shuffled and a
large source doesn't cause data skew.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    expr,
    least,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from feedloom.bounded import stage_and_broadcast_if_small
from feedloom.errors import ConfigurationError
from feedloom.llm.frames import unique_column_name, with_row_number
from feedloom.workspace import Scratch

# Sizes are aggregated into 4,096 slices of the 64-bit hash range, so only one slice per source needs sorting.
_SLICE_SHIFT = 64 - 12


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with null last."""
    sources = with_row_number(
        documents.select("source").distinct(), "number", [asc_nulls_last("source")]
    )
    weights = array(*(lit(float(weight)) for weight in cycle))
    return sources.select(
        "source", weights[(col("number") % len(cycle)).cast("int")].alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build a per-source sampling plan from ``(doc_id, source, size)`` and ``(source, weight)``.

    A budget of ``share`` times the total size is allocated by weight. A source that would exceed ``max_epochs``
    is clamped, and its excess is redistributed by weight until no source exceeds the cap (water-filling). If all
    sources are clamped, the mix is smaller than requested.

    Each row holds the ``source_size``, the ``target`` size, the full ``epochs`` in that target, and the hash cutoff
    ``last_lot``. Documents whose seeded hash is at or below the cutoff get one extra copy, which meets the target
    to within half a document.

    Null is treated as a regular source. Null sizes count as 0, duplicate weights are summed, and a source with no
    positive weight or no size isn't sampled. Rows with the same ``doc_id`` are all counted and have the same hash.
    """
    if share < 0 or max_epochs < 0:
        raise ConfigurationError("the share and the number of epochs can't be negative")
    size = coalesce(col("size").cast("bigint"), lit(0))
    hashed_docs = sizes.select(
        "source", size.alias("size"), _sampling_hash(lit(seed)).alias("lot")
    )
    hashed_docs = hashed_docs.withColumn("slice", shiftright("lot", _SLICE_SHIFT))

    with Scratch(sizes.sparkSession) as scratch:
        slice_sizes = scratch.stage(
            hashed_docs.groupBy("source", "slice").agg(F.sum("size").alias("size")),
            "slices",
        )
        sources = scratch.stage(_aggregate_sources(slice_sizes, weights), "sources")
        cap = col("source_size").cast("double") * max_epochs
        capped_target = least(
            cap, col("weight") * _solve_target_per_weight(sources, cap, share)
        )
        targets = sources.select(
            "source",
            "source_size",
            when(_has_positive_weight(), capped_target).otherwise(0.0).alias("target"),
        )
        targets = targets.withColumn(
            "epochs", expr("int(floor(target / greatest(source_size, 1)))")
        )

        remainders = targets.selectExpr(
            "source", "target - epochs * source_size AS missing"
        )
        cutoffs = _find_hash_cutoffs(hashed_docs, slice_sizes, remainders, scratch)
        plan = _join_on_source(targets, cutoffs, "cut", "left").select(
            *targets.columns, "cut.last_lot"
        )
        return stage_and_broadcast_if_small(
            plan.withColumn("seed", lit(seed)), Scratch(sizes.sparkSession)
        )


def with_copy_counts(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each document's number of ``copies`` in the mix, and the ``source_size`` and ``target`` of its source.

    Documents whose source isn't in the plan get 0 copies.
    """
    plan_col = unique_column_name(documents, "plan")
    source_plan = col(plan_col)
    has_extra_copy = coalesce(
        _sampling_hash(source_plan["seed"]) <= source_plan["last_lot"], lit(False)
    )
    new_columns = {
        "source_size": source_plan["source_size"],
        "target": source_plan["target"],
        "copies": coalesce(source_plan["epochs"], lit(0)) + has_extra_copy.cast("int"),
    }
    return (
        _join_on_source(documents, plan, plan_col, "left")
        .withColumns(new_columns)
        .drop(plan_col)
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row by its copy count from :func:`with_copy_counts`, returning exactly the input columns."""
    packed_rows = documents.select("doc_id", "source", struct("*").alias("row"))
    return with_copy_counts(packed_rows, plan).selectExpr(
        "inline(array_repeat(row, copies))"
    )


def _sampling_hash(seed: Column) -> Column:
    return xxhash64(seed, "doc_id")


def _has_positive_weight() -> Column:
    return col("weight") > 0


def _join_on_source(
    df: DataFrame, lookup: DataFrame, struct_col: str, how: str = "inner"
) -> DataFrame:
    """Do a null-safe join on ``source``, adding the matching ``lookup`` row as the struct column ``struct_col``."""
    packed = lookup.select(struct(*lookup.columns).alias(struct_col))
    return df.join(packed, col("source").eqNullSafe(col(struct_col)["source"]), how)


def _aggregate_sources(slice_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    combined = slice_sizes.unionByName(
        weights.selectExpr("source", "double(weight) AS weight"),
        allowMissingColumns=True,
    )
    totals = combined.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum("weight").alias("weight")
    )
    return totals.filter("source_size IS NOT NULL")


def _solve_target_per_weight(sources: DataFrame, cap: Column, share: float) -> float:
    """Solve for the target size per unit of weight of the unclamped sources. It never decreases between iterations."""
    target_per_weight, prev_n_clamped = 0.0, None
    while True:
        is_clamped = cap <= col("weight") * target_per_weight
        total_size, clamped_size, unclamped_weight, n_clamped = sources.agg(
            F.sum("source_size"),
            F.sum(when(_has_positive_weight() & is_clamped, cap).otherwise(0.0)),
            F.sum(when(_has_positive_weight() & ~is_clamped, col("weight"))),
            count_if(_has_positive_weight() & is_clamped),
        ).first()
        if not unclamped_weight:
            return math.inf
        if n_clamped == prev_n_clamped:
            return target_per_weight
        target_per_weight = max(
            target_per_weight, (share * total_size - clamped_size) / unclamped_weight
        )
        prev_n_clamped = n_clamped


def _find_hash_cutoffs(
    hashed_docs: DataFrame,
    slice_sizes: DataFrame,
    remainders: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Find the hash at which each source's cumulative size, in hash order, is closest to its ``missing`` size."""

    def with_remaining_size(df: DataFrame, order_col: str) -> DataFrame:
        preceding_size = F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - col("size")
        return df.withColumn("room", col("goal.missing") - preceding_size)

    crosses_target = "room > 0 AND room <= size"
    cutoff_slices = with_remaining_size(
        _join_on_source(slice_sizes, remainders, "goal"), "slice"
    ).filter(crosses_target)
    cutoff_slices = stage_and_broadcast_if_small(
        cutoff_slices.selectExpr("source", "slice", "room AS missing"), scratch
    )
    candidates = _join_on_source(hashed_docs, cutoff_slices, "goal").filter(
        "slice = goal.slice"
    )
    candidates = candidates.groupBy("source", "goal", "lot").agg(
        F.sum("size").alias("size")
    )
    cutoff_expr = "if(2 * room >= size, lot, try_subtract(lot, 1)) AS last_lot"
    return (
        with_remaining_size(candidates, "lot")
        .filter(crosses_target)
        .selectExpr("source", cutoff_expr)
    )
