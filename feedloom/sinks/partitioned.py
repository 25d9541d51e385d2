"""Upserts into plain partitioned Parquet tables, rewriting only the affected partitions."""

from __future__ import annotations

import json
import logging
import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, to_json
from pyspark.sql.types import StructType

from feedloom.bounded import collect_bounded, create_empty_df
from feedloom.files import PARQUET_OPTIONS, HadoopPath

log = logging.getLogger(__name__)


class PartitionedTable:
    """A Parquet table partitioned by a non-null integer column, readable by any Parquet reader.

    Swapping partition directories isn't atomic, so a merge first stages the new data in ``_journal``, which
    readers ignore. If a run is interrupted during the swap, the next run completes it from the journal.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_col: str
    ) -> None:
        self.spark = spark
        self.folder = HadoopPath(spark, path)
        self.schema = schema
        self.partition = partition_col
        self._journal = self.folder / "_journal" / "rows"

    def read(self) -> DataFrame:
        """Read the table, using the journal for any partitions with a pending swap."""
        if not self.folder.exists():
            return create_empty_df(self.spark, self.schema)
        stored_df = self._scan(self.folder)
        if swap := self._unfinished_swap():
            return stored_df.filter(~col(self.partition).isin(swap["touched"])).union(
                self._scan(self._journal)
            )
        return stored_df

    def create(self, df: DataFrame) -> None:
        """Create or overwrite the entire table."""
        self._write(df, "static")

    def partitions_touched(self, df: DataFrame, keys_df: DataFrame) -> set[int]:
        """Return the partitions that receive rows from ``df`` or match ``keys_df``. Scans only the key columns."""
        matched_df = filter_by_keys(self.read(), keys_df, "left_semi").select(
            self.partition
        )
        affected_df = matched_df.union(df.select(self.partition)).distinct()
        return {value for (value,) in collect_bounded(affected_df, "partitions")}

    def merge(
        self,
        df: DataFrame,
        keys_df: DataFrame,
        partitions: Collection[int] | None = None,
    ) -> set[int]:
        """Delete the rows that match ``keys_df`` from any partition, then insert ``df``.

        Key matching is null-safe. The merge is idempotent if ``keys_df`` includes every key in ``df``.
        Returns the rewritten partitions; pass them as ``partitions`` if they are already known.
        """
        self._finish_swap()
        partitions = set(
            self.partitions_touched(df, keys_df) if partitions is None else partitions
        )
        if not partitions:
            return partitions
        merged_df = filter_by_keys(
            self._read_partitions(partitions), keys_df, "left_anti"
        ).union(df.select(*self.schema.names))
        observation = Observation()
        merged_df = merged_df.observe(
            observation, to_json(collect_set(self.partition)).alias("partitions")
        )
        merged_df.write.mode("overwrite").options(**PARQUET_OPTIONS).parquet(
            str(self._journal)
        )
        emptied = partitions - set(json.loads(observation.get["partitions"]))
        (self._journal / "_ready").create_text(
            json.dumps({"touched": sorted(partitions), "emptied": sorted(emptied)})
        )
        self._finish_swap()
        log.info(
            "%s: rewrote %d partitions, %d of them now empty",
            self.folder,
            len(partitions),
            len(emptied),
        )
        return partitions

    def _scan(self, base_path: HadoopPath, *partition_dirs: str) -> DataFrame:
        paths = [str(base_path / name) for name in partition_dirs] or [str(base_path)]
        reader = self.spark.read.schema(self.schema).option("basePath", str(base_path))
        return reader.parquet(*paths).select(*self.schema.names)

    def _read_partitions(self, partitions: Collection[int]) -> DataFrame:
        """Read partitions by path instead of filtering, to avoid listing the files in other partitions."""
        partition_dirs = {
            f"{self.partition}={value}" for value in partitions
        }.intersection(self.folder.names())
        return (
            self._scan(self.folder, *partition_dirs)
            if partition_dirs
            else create_empty_df(self.spark, self.schema)
        )

    def _unfinished_swap(self) -> dict[str, list[int]] | None:
        ready_marker = self._journal / "_ready"
        done_marker = self._journal / "_done"
        return (
            json.loads(ready_marker.read_text())
            if ready_marker.exists() and not done_marker.exists()
            else None
        )

    def _finish_swap(self) -> None:
        if not (swap := self._unfinished_swap()):
            return
        self._write(self._scan(self._journal), "dynamic")
        for value in swap["emptied"]:
            empty_df = create_empty_df(self.spark, self.schema).drop(self.partition)
            empty_df.write.mode("overwrite").parquet(
                str(self.folder / f"{self.partition}={value}")
            )
        (self._journal / "_done").create_text("")

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        # Rebalance to write one file per small partition and split skewed partitions across tasks.
        writer = (
            df.hint("rebalance", self.partition)
            .write.mode("overwrite")
            .partitionBy(self.partition)
        )
        writer.options(**PARQUET_OPTIONS).option(
            "partitionOverwriteMode", overwrite_mode
        ).parquet(str(self.folder))


def filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Filter ``df`` with a null-safe semi or anti join on all columns of ``keys_df``."""
    key_cols = keys_df.columns
    conditions = (col(name).eqNullSafe(col(f"_wanted_{name}")) for name in key_cols)
    return df.join(
        keys_df.toDF(*(f"_wanted_{name}" for name in key_cols)),
        reduce(operator.and_, conditions),
        how,
    )
