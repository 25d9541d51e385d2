"""Global row numbers and lag values, computed without shuffling a whole table or key into one partition.

Rows are split by sort order into ranges of roughly equal size. Window functions run within each range,
and only per-range summaries are exchanged. The boundaries are fixed before the job starts, so a task
retried after executor loss produces the same row numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnotnull, isnull, lag
from pyspark.sql.types import NumericType

from feedloom.bounded import BROADCAST_ROWS, collect_bounded, create_small_df
from feedloom.functions.names import column, quoted

RANGE_COLUMN = "_order_range"

_MAX_RANGES = 16_384
_MIN_ROWS_PER_RANGE = 1_000
_SAMPLE_PER_RANGE = 200
_ROWS_PER_SORT = 50_000
# Ranges are hash-partitioned across tasks; using several per task reduces skew from hash collisions.
_RANGES_PER_TASK = 4


def compute_range_boundaries(
    df: DataFrame, name: str, n_ranges: int | None = None, n_rows: int | None = None
) -> list[float]:
    """Return ascending boundaries that split a numeric column into ranges with roughly equal row counts.

    Only that column is read. The boundaries are quantiles of a sample whose size depends only on the number
    of ranges; they affect task balance but never the results. Pass ``n_rows``, if known, to skip a count.
    """
    if not isinstance(df.schema[name].dataType, NumericType):
        raise TypeError(
            f"the order must start with a numeric column, which {name!r} isn't"
        )
    n_rows = df.count() if n_rows is None else n_rows
    n_ranges = n_ranges or _choose_range_count(df.sparkSession, n_rows)
    sample_fraction = min(1.0, n_ranges * _SAMPLE_PER_RANGE / max(n_rows, 1))
    sample = df.select(column(name).cast("double").alias("value")).sample(
        sample_fraction, seed=0
    )
    probabilities = ", ".join(f"{index / n_ranges}D" for index in range(n_ranges))
    [quantiles] = sample.selectExpr(
        f"percentile_approx(value, array({probabilities}), {10 * n_ranges})"
    ).first()
    return sorted(
        {quantile for quantile in (quantiles or [])[1:] if math.isfinite(quantile)}
    )


def _choose_range_count(spark: SparkSession, n_rows: int) -> int:
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    n_tasks = max(int(spark.conf.get(conf_key) or 1) for conf_key in conf_keys)
    return max(
        _RANGES_PER_TASK,
        min(n_tasks * _RANGES_PER_TASK, n_rows // _MIN_ROWS_PER_RANGE, _MAX_RANGES),
    )


def with_order_range(
    df: DataFrame, name: str, borders: Sequence[float] | None = None
) -> DataFrame:
    """Add :data:`RANGE_COLUMN`, a zero-based range index that is non-decreasing in column ``name``."""
    borders = compute_range_boundaries(df, name) if borders is None else borders
    bucketizer = Bucketizer(
        splits=[-math.inf, *(borders or [0]), math.inf],
        inputCol="_order_value",
        outputCol="_bucket",
    )
    bucketed_df = bucketizer.transform(df.withColumn("_order_value", column(name)))
    return bucketed_df.withColumn(RANGE_COLUMN, expr("coalesce(int(_bucket), 0)")).drop(
        "_order_value", "_bucket"
    )


def _rank_in_range(order: Sequence[str], partition_cols: Sequence[str] = ()) -> str:
    partition_by, order_by = (
        ", ".join(map(quoted, names))
        for names in ([*partition_cols, RANGE_COLUMN], order)
    )
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})"


def global_row_number(order: Sequence[str], range_counts: Mapping[int, int]) -> Column:
    """Return the zero-based global row number, given the row count per range. Requires :data:`RANGE_COLUMN`."""
    counts = (
        range_counts.get(range_id, 0)
        for range_id in range(max(range_counts, default=0))
    )
    offsets = ", ".join(f"{offset}L" for offset in accumulate(counts, initial=0))
    return expr(f"array({offsets})[{RANGE_COLUMN}] + {_rank_in_range(order)} - 1")


def count_rows_per_range(bucketed_df: DataFrame) -> dict[int, int]:
    """Return the row count for each range."""
    return dict(
        collect_bounded(
            bucketed_df.groupBy(RANGE_COLUMN).count(), "order ranges", _MAX_RANGES
        )
    )


def with_ordinal(
    df: DataFrame, name: str, order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Add a consecutive, zero-based row number according to ``order``.

    ``df`` is shuffled once, after its leading order column is scanned to compute range boundaries and counts.
    """
    bucketed_df = with_order_range(df, order[0])
    return bucketed_df.withColumn(
        name, global_row_number(order, count_rows_per_range(bucketed_df))
    ).drop(RANGE_COLUMN)


def with_ordinal_per_entity(
    df: DataFrame, name: str, order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Like :func:`with_ordinal`, but restart the numbering at 0 for each ``entity``."""
    bucketed_df = with_order_range(df, order[0])
    range_counts = collect_bounded(
        bucketed_df.groupBy("entity", RANGE_COLUMN).count(),
        "entity ranges",
        BROADCAST_ROWS,
    )
    running_counts, offset_rows = Counter(), []
    for entity, range_id, n_rows in sorted(range_counts):
        offset_rows.append((entity, range_id, running_counts[entity]))
        running_counts[entity] += n_rows
    offsets = create_small_df(
        df.sparkSession,
        offset_rows,
        f"entity string, {RANGE_COLUMN} int, _start bigint",
    )
    ordinal = expr(f"_start + {_rank_in_range(order, ['entity'])} - 1")
    return (
        bucketed_df.join(broadcast(offsets), ["entity", RANGE_COLUMN])
        .withColumn(name, ordinal)
        .drop(RANGE_COLUMN, "_start")
    )


def distributed_limit(
    df: DataFrame, limit: int, order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the first ``limit`` rows according to ``order`` without moving them to a single partition.

    Ranges before the cutoff are kept in full and later ranges are dropped. The range containing the cutoff
    is split recursively until it is small enough to sort.
    """
    bucketed_df = with_order_range(df, order[0])
    range_counts = count_rows_per_range(bucketed_df)
    n_remaining = limit
    for range_id, n_rows in sorted(range_counts.items()):
        if n_rows > n_remaining:
            break
        n_remaining -= n_rows
    else:
        return df

    cutoff_df = bucketed_df.filter(col(RANGE_COLUMN) == range_id)
    if n_rows > _ROWS_PER_SORT and len(range_counts) > 1:
        head_df = distributed_limit(cutoff_df.drop(RANGE_COLUMN), n_remaining, order)
    else:
        head_df = cutoff_df.withColumn("_rank", expr(_rank_in_range(order))).filter(
            col("_rank") <= n_remaining
        )
    return (
        bucketed_df.filter(col(RANGE_COLUMN) < range_id)
        .drop(RANGE_COLUMN)
        .union(head_df.drop(RANGE_COLUMN, "_rank"))
    )


def with_previous_value(
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    order: str = "seq",
    borders: Sequence[float] | None = None,
) -> DataFrame:
    """Add the ``order`` value of the previous row with the same key, or null for a key's first row.

    This is equivalent to ``lag`` but handles skewed keys too large for one task: only a key's first row
    in each range needs a value from an earlier range.
    """
    range_window = Window.partitionBy(*keys, RANGE_COLUMN).orderBy(order)
    full_range_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged_df = with_order_range(df, order, borders).withColumns(
        {
            name: lag(order).over(range_window),
            "_range_end": F.max(order).over(full_range_window),
        }
    )
    prev_range_end = lag("_range_end").over(
        Window.partitionBy(*keys).orderBy(RANGE_COLUMN)
    )
    range_start_df = lagged_df.filter(isnull(name)).withColumn(name, prev_range_end)
    return (
        lagged_df.filter(isnotnull(name))
        .union(range_start_df)
        .drop(RANGE_COLUMN, "_range_end")
    )
