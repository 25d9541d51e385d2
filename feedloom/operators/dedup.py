"""Deduplicate rows by key using an explicit ordering.

Each task reduces its partition to one row per key before the shuffle, so a skewed key with a third of
the rows costs no more than any other. Spark does this automatically for aggregations and for filters
on ``row_number() = 1``, which it plans as a partial ``WindowGroupLimit``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, max_by, min_by, row_number, struct

from feedloom.functions.names import column


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("seq",),
    **totals: Column,
) -> DataFrame:
    """Return the first row for each key according to ``order``. Null keys form one group.

    Rows that tie on ``order`` must be exact duplicates. ``totals`` specifies additional per-key
    aggregates, such as ``n_copies=F.count("*")``.
    """
    return _deduplicate(df, keys, order, last=False, totals=totals)


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("seq",),
    **totals: Column,
) -> DataFrame:
    """Like :func:`keep_first`, but return the last row for each key."""
    return _deduplicate(df, keys, order, last=True, totals=totals)


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    last: bool,
    totals: dict[str, Column],
) -> DataFrame:
    key_cols = list(map(column, keys))
    order_cols = list(map(column, order))
    if not totals and not df.isStreaming:
        # A window processes whole rows, which is a third faster for wide rows than aggregating each column.
        rank = row_number().over(
            Window.partitionBy(*key_cols).orderBy(
                *(map(desc, order_cols) if last else order_cols)
            )
        )
        return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")

    agg_fn, rank = max_by if last else min_by, (
        struct(*order_cols) if len(order_cols) > 1 else order_cols[0]
    )
    value_cols = [name for name in df.columns if name not in keys]
    # Aggregate each column separately, rather than as a struct, so Catalyst can prune unused columns.
    deduplicated_df = df.groupBy(*key_cols).agg(
        *(agg_fn(column(name), rank) for name in value_cols), *totals.values()
    )
    return deduplicated_df.toDF(*keys, *value_cols, *totals).select(
        *map(column, [*df.columns, *totals])
    )
