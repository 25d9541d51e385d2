"""Delivery metrics: duplicates, revisions, late arrivals and volumes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    datediff,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    max_by,
    min_by,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    when,
)

from feedloom.functions import json_values as J
from feedloom.functions.digests import comparison_key
from feedloom.operators.cells import explode_non_null_cells
from feedloom.operators.ordinals import compute_range_boundaries, with_previous_value
from feedloom.operators.records import key_as_string, with_key_name
from feedloom.operators.tables import is_active
from feedloom.rules import DEFAULT_RULES, Rules
from feedloom.sources.responses import has_failed
from feedloom.sources.windows import LOOKBACK_DAYS, Period
from feedloom.workspace import stage

# The quantile sketch has a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000


def change_log(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the cells that differ between each record and the previous record with the same key.

    ``change_type`` is ``set``, ``cleared`` or ``changed``. Previous versions are found using only the keys,
    and only the matched pairs of records are exploded.
    """
    records = stage(records.select("entity", "seq", "position", "record"), "records")
    keyed = with_key_name(records, "link_key", rules).filter(isnotnull("key_name"))
    keys = keyed.select(
        "entity",
        "seq",
        explode(array(key_as_string(col("key_name"), rules))).alias("key"),
    )
    lagged = with_previous_value(
        keys.filter(isnotnull("key")),
        "previous_seq",
        ["entity", "key"],
        borders=compute_range_boundaries(records, "seq"),
    )
    pairs = lagged.filter(isnotnull("previous_seq"))
    sides = pairs.select(
        "seq",
        "previous_seq",
        posexplode(array("previous_seq", "seq")).alias("is_new", "source"),
    )
    versions = sides.join(records.withColumnRenamed("seq", "source"), "source")

    cells = explode_non_null_cells(versions, "seq", "entity", "previous_seq", "is_new")
    compared = (
        cells.withColumn("value", J.equality_key(col("value")))
        .groupBy("seq", "column_name", "entity", "previous_seq")
        .agg(
            expr("max(if(is_new = 0, value, NULL)) AS old"),
            expr("max(if(is_new = 1, value, NULL)) AS new"),
        )
    )
    change_type = (
        when(isnull("old"), "set").when(isnull("new"), "cleared").otherwise("changed")
    )
    return (
        compared.filter("old IS DISTINCT FROM new")
        .withColumn("change_type", change_type)
        .drop("old", "new")
    )


def replay_conflicts(
    deliveries: DataFrame, key: str, compare_cols: Sequence[str]
) -> DataFrame:
    """Return duplicate keys with the ``effect`` of keeping the first delivery instead of the last.

    A version is defined by ``state`` and ``compare_cols``. The effect is ``lost`` (became active
    later), ``not_retired`` (became inactive later), ``stale`` (was revised) or ``none``.
    Only the :func:`comparison_key` of ``compare_cols`` is shuffled.
    """
    versions = (
        deliveries.filter(isnotnull(key))
        .groupBy(
            key, "state", comparison_key(deliveries, compare_cols).alias("_content")
        )
        .agg(
            count("*").alias("n_rows"),
            F.min("seq").alias("earliest"),
            F.max("seq").alias("latest"),
        )
    )
    key_stats = versions.groupBy(key).agg(
        F.sum("n_rows").alias("n_copies"),
        count("*").alias("n_versions"),
        F.min("earliest").alias("first_seq"),
        F.max("latest").alias("last_seq"),
        min_by("state", "earliest").alias("first_state"),
        max_by("state", "latest").alias("last_state"),
        min_by("latest", "earliest").alias("first_version_last_seen"),
    )
    was_active = is_active("first_state")
    is_now_active = is_active("last_state")
    effect = (
        when(~was_active & is_now_active, "lost")
        .when(was_active & ~is_now_active, "not_retired")
        .when(expr("first_version_last_seen < last_seq"), "stale")
        .otherwise("none")
    )
    return (
        key_stats.filter("n_copies > 1")
        .withColumn("effect", effect)
        .drop("first_version_last_seen")
    )


def lateness_stats(
    df: DataFrame,
    event_date: Column,
    group_col: str,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Summarize the lag in days from ``event_date`` to ``received_at``, grouped by ``group_col``.

    ``n_missed`` counts the rows that arrive too late for the lookback window. Quantiles are exact and are
    computed from a histogram of the lags, which stays small regardless of a group's row count.
    """
    lag = datediff(col("received_at").cast("date"), event_date)
    histogram = df.groupBy(group_col, lag.alias("lag")).agg(count("*").alias("n"))
    n_dated = expr("if(lag IS NULL, 0, n)")
    group_window = Window.partitionBy(group_col)
    cumulative = histogram.withColumns(
        {
            "n_up_to": F.sum(n_dated).over(group_window.orderBy("lag")),
            "n_dated": F.sum(n_dated).over(group_window),
        }
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    def percentile(percent: int) -> Column:
        return F.min(when(col("n_up_to") * 100 >= col("n_dated") * percent, col("lag")))

    return cumulative.groupBy(group_col).agg(
        F.sum("n").alias("n_rows"),
        count_where(isnull("lag")).alias("n_undated"),
        count_where(col("lag") < 0).alias("n_ahead"),
        count_where(col("lag") > lookback_days).alias("n_missed"),
        percentile(50).alias("median_lag"),
        percentile(99).alias("p99_lag"),
        F.max("lag").alias("max_lag"),
    )


def volume_trend(
    df: DataFrame, event_date: Column, group_col: str, period: Period
) -> DataFrame:
    """Return ``n_rows``, the trend's ``expected`` count and ``is_short`` per ``group_col`` and complete window.

    The trend is a least-squares linear fit over all windows, including empty ones, clamped to a minimum of 1.
    ``is_short`` flags windows that are more than two Poisson standard deviations below the trend.
    """
    n = period.n_complete_windows
    counts = df.groupBy(
        group_col, period.window_of(event_date).alias("window_no")
    ).count()
    # Center x on the middle window, in half-window units, so all sums are integers and only one division is needed.
    x = col("window_no") * 2 - (n - 1)
    sum_of_x_squared = max(n * (n * n - 1) // 3, 1)
    trend_stats = (
        counts.filter(col("window_no").between(0, n - 1))
        .groupBy(group_col)
        .agg(
            map_from_entries(collect_list(struct("window_no", "count"))).alias(
                "counts"
            ),
            F.sum("count").alias("sum_y"),
            F.sum(x * col("count")).alias("sum_xy"),
        )
    )
    fitted = (col("sum_y") * float(sum_of_x_squared) + col("sum_xy") * x * float(n)) / (
        n * sum_of_x_squared
    )
    windows = trend_stats.withColumn(
        "window_no", explode(sequence(lit(0), lit(n - 1)))
    ).select(
        group_col,
        "window_no",
        expr("coalesce(try_element_at(counts, window_no), 0) AS n_rows"),
        greatest(fitted, lit(1.0)).alias("expected"),
    )
    return windows.selectExpr("*", "n_rows < expected - 2 * sqrt(expected) AS is_short")


def response_sizes(responses: DataFrame) -> DataFrame:
    """Compute approximate quantiles of ``bytes`` and ``records`` for each entity's successful responses."""
    measures = responses.filter(~has_failed()).select(
        "entity",
        octet_length("body").cast("bigint").alias("bytes"),
        col("n_records").alias("records"),
    )
    quantiles = percentile_approx("size", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        measures.unpivot("entity", ["bytes", "records"], "measure", "size")
        .groupBy("entity", "measure")
        .agg(
            count("*").alias("n_responses"),
            F.max("size").alias("max_value"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )
