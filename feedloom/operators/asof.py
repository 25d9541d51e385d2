"""As-of (point-in-time) lookups by key and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import isnull, last, struct

from feedloom.operators.dedup import keep_last


def lookup_as_of(
    df: DataFrame, versions: DataFrame, key: str, date_col: str, tie_break: str
) -> DataFrame:
    """Return the values of the version in effect for each distinct ``(key, date_col)`` pair in ``df``.

    ``versions`` has the same two columns, with ``date_col`` as the effective date. Among versions with the
    same date, the highest ``tie_break`` is used. Pairs with a null or no matching version are dropped.

    Both sides are deduplicated by key and date before the union, so the rows of even a heavily skewed key
    are bounded by the number of dates. The result can be joined back with an equi-join.
    """
    value_cols = [
        name for name in versions.columns if name not in (key, date_col, tie_break)
    ]
    daily_versions = keep_last(
        versions.dropna(subset=[key, date_col]), [key, date_col], [tie_break]
    )
    changes = daily_versions.select(
        key, date_col, struct(*value_cols).alias("_version")
    )
    lookup_keys = df.select(key, date_col).dropna().distinct()
    timeline = changes.unionByName(lookup_keys, allowMissingColumns=True).withColumn(
        "_asked", isnull("_version")
    )
    window = (
        Window.partitionBy(key)
        .orderBy(date_col, "_asked")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    forward_filled_df = timeline.withColumn(
        "_version", last("_version", ignorenulls=True).over(window)
    )
    return forward_filled_df.filter("_asked AND _version IS NOT NULL").select(
        key, date_col, "_version.*"
    )
