"""Incremental loads that merge a batch of recent rows into existing tables instead of overwriting them."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit
from pyspark.sql.types import StructType

from feedloom.bounded import collect_bounded, create_empty_df
from feedloom.functions.dates import parse_date
from feedloom.functions.names import (
    child_table_name,
    foreign_key_column,
    stored_name,
    stored_root_name,
)
from feedloom.operators.dedup import keep_last
from feedloom.operators.nesting import explode_children
from feedloom.operators.tables import flatten_structs, is_active, normalize_columns
from feedloom.sinks.bucketed import BucketedTable, key_range_id
from feedloom.sinks.partitioned import PartitionedTable
from feedloom.sources.windows import Period
from feedloom.workspace import Scratch, stage

WINDOW = "window_no"
UNDATED_WINDOW = -1


def latest_rows(updates: DataFrame, key: str) -> DataFrame:
    """Return the latest row per key. Rows with a null key can't be merged and are dropped."""
    return keep_last(updates.filter(isnotnull(key)), [key])


class CurrentFamily:
    """Incrementally merged parent and child tables for a typed entity's active rows and one of its array columns.

    All tables are co-bucketed by the parent key, so a merge reads and rewrites only the affected buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        entity: str,
        key: str,
        array: str,
        n_buckets: int | None = None,
    ) -> None:
        self.key = key
        self.array = array
        self.link = foreign_key_column(entity)
        empty_df = create_empty_df(spark, schema)
        empty_parents, empty_children = self._split(empty_df)

        def build_table(
            name: str, df: DataFrame, bucket_key: str, bucket_count: int | None
        ) -> BucketedTable:
            return BucketedTable(
                spark,
                f"{path}/{name}",
                df.schema,
                key_range_id(col(bucket_key)),
                bucket_count,
            )

        self.parents = build_table(
            stored_root_name(entity), empty_parents, key, n_buckets
        )
        self.children = build_table(
            stored_name(child_table_name(entity, array)),
            empty_children,
            self.link,
            self.parents.n_buckets,
        )
        self.versions = build_table(
            "versions", empty_df.select(key, "seq"), key, self.parents.n_buckets
        )

    def create(self, df: DataFrame) -> None:
        """Initialize the parent and child tables from rows with unique keys."""
        parents, children = self._split(df)
        self.parents.create(parents)
        self.children.create(children)

    def merge(self, batch: DataFrame, buckets: Collection[int] | None = None) -> None:
        """Merge rows with unique keys: upsert active rows and delete the rest, along with their children."""
        parents, children = self._split(batch)
        keys = batch.select(self.key)
        buckets = self.parents.buckets_of(keys) if buckets is None else buckets
        self.parents.merge(parents, keys, buckets)
        self.children.merge(children, keys.toDF(self.link), buckets)

    def merge_newer(self, updates: DataFrame) -> None:
        """Merge the latest update per key, unless this method has already applied it or a newer one.

        ``versions`` tracks the last applied ``seq`` per key, including deleted keys, so a stale update can't
        overwrite or restore a row. It is written last, so an interrupted merge is fully reapplied on retry.
        """
        with Scratch(updates.sparkSession) as scratch:
            latest = scratch.stage(latest_rows(updates, self.key), "batch")
            buckets = self.parents.buckets_of(latest)
            applied_versions = self.versions.read(buckets).toDF(self.key, "_applied")
            changes = latest.join(applied_versions, self.key, "left").filter(
                "seq > _applied OR _applied IS NULL"
            )
            changes = changes.select(*updates.columns)
            self.merge(changes, buckets)
            self.versions.merge(
                changes.select(self.key, "seq"), changes.select(self.key), buckets
            )

    def _split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        active_df = df.filter(is_active())
        children = explode_children(
            active_df, self.array, col(self.key).alias(self.link)
        )
        parents, children = (
            normalize_columns(flatten_structs(table))
            for table in (active_df.drop(self.array), children)
        )
        return parents, children


def with_window(df: DataFrame, date_column: str, period: Period) -> DataFrame:
    """Add the window number for a date string column. Dates before the period and unparseable dates get -1."""
    return df.withColumn(
        WINDOW, greatest(period.window_of(parse_date(date_column)), lit(UNDATED_WINDOW))
    )


def refresh_windows(table: PartitionedTable, batch: DataFrame, key: str) -> DataFrame:
    """Upsert rows with unique keys into a table partitioned by window. Rows may move between partitions.

    Returns one row per window that is non-empty before or after the merge, with ``n_before``,
    ``n_removed``, ``n_added``, ``n_after`` and whether its files were ``rewritten``.
    """
    keys = batch.select(key)
    existing = table.read().join(keys.withColumn("replaced", lit(1)), key, "left")
    deltas = existing.selectExpr(
        WINDOW, "1 AS n_before", "nvl(replaced, 0) AS n_removed", "0 AS n_added"
    )
    deltas = deltas.union(batch.selectExpr(WINDOW, "0", "0", "1"))
    totals = deltas.groupBy(WINDOW).agg(
        *(F.sum(name).alias(name) for name in deltas.columns[1:])
    )
    # The stats are computed from the old files, so materialize them before the merge replaces those files.
    merge_stats = stage(totals, "window-changes").selectExpr(
        "*",
        "n_before - n_removed + n_added AS n_after",
        "n_removed + n_added > 0 AS rewritten",
    )
    affected_windows = collect_bounded(
        merge_stats.filter("rewritten").select(WINDOW), "windows"
    )
    table.merge(batch, keys, [window for (window,) in affected_windows])
    return merge_stats
