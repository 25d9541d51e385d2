"""Referential integrity checks for independently synced tables, and hot key detection."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    spark_partition_id,
)

from feedloom.bounded import create_small_df
from feedloom.functions.names import quoted

_SKETCH_MERGE_GROUPS = 512


def check_referential_integrity(
    target: DataFrame, foreign_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rows, nulls, orphan rows and distinct orphan values for each named foreign key to ``target``.

    Each input must have a single column. Inputs are unioned and counted by value in one aggregation, so the
    target is read once, duplicate target keys cause no fan-out and there is no join for hot keys to skew.
    """
    tagged_dfs = [
        df.toDF("value").withColumn("link", lit(name))
        for name, df in foreign_keys.items()
    ]
    tagged_dfs.append(target.toDF("value").withColumn("link", lit(None)))
    count_exprs = [count_if(col("link") == name) for name in foreign_keys]
    by_value = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("value")
        .agg(
            bool_or(isnull("link")).alias("resolves"),
            map_from_arrays(lit(list(foreign_keys)), array(*count_exprs)).alias("uses"),
        )
    )
    counts = by_value.selectExpr(
        "explode(uses) AS (link, n)",
        "value IS NULL AS is_null",
        "value IS NOT NULL AND NOT resolves AS is_orphan",
    )
    zeros = create_small_df(
        target.sparkSession,
        [(fk, 0, False, False) for fk in foreign_keys],
        counts.schema.toDDL(),
    )
    return (
        counts.union(zeros)
        .groupBy("link")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(if(is_null, n, 0)) AS n_null"),
            expr("sum(if(is_orphan, n, 0)) AS n_orphans"),
            expr("count_if(is_orphan AND n > 0) AS n_orphan_values"),
        )
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Return each column's heavy hitters as ``field_name``, ``field_value`` and ``approx_rows``.

    Includes every value whose fraction of ``n_rows`` is at least ``support``, and none below half of that.
    A single pass builds a fixed-size sketch per column, so the distinct values are never shuffled.
    """
    threshold = 0.75 * support
    # The sketch's count error is at most 3.5 * n_rows / capacity, and null takes one of the top-k slots.
    capacity = math.ceil(20 / support)
    k = math.ceil(1 / threshold) + 1
    sketches = (
        expr(f"approx_top_k_accumulate(string({quoted(name)}), {capacity})")
        for name in columns
    )
    # Merge in two stages so that no single task receives every partition's sketches.
    partial_sketches = (
        df.withColumn("_lane", spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("_lane")
        .agg(
            count("*").alias("n_rows"),
            map_from_arrays(lit(list(columns)), array(*sketches)).alias("by_name"),
        )
    )
    merged_sketches = (
        partial_sketches.select(
            "n_rows", explode("by_name").alias("field_name", "sketch")
        )
        .groupBy("field_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
        )
    )
    top_k_expr = (
        f"inline(approx_top_k_estimate(sketch, {k})) AS (field_value, approx_rows)"
    )
    candidates = merged_sketches.selectExpr("field_name", top_k_expr, "n_rows")
    return candidates.filter(
        isnotnull("field_value") & (col("approx_rows") >= col("n_rows") * threshold)
    )
