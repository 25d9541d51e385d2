"""Key-based upserts into Parquet whose cost scales with the batch size rather than the table size."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    lit,
    pmod,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from feedloom.bounded import collect_bounded, create_empty_df
from feedloom.files import PARQUET_OPTIONS, HadoopPath, CommitLog
from feedloom.functions.names import column
from feedloom.sinks.partitioned import filter_by_keys

KEYS_PER_RANGE = 4_096
# Partition column names, which can't be used for data columns.
RESERVED_NAMES = _BUCKET, _SIDE = "key_bucket", "bucket_side"


def key_range_id(key: Column) -> Column:
    """Return a range ID shared by :data:`KEYS_PER_RANGE` consecutive integers. Any other key gets its own range.

    IDs are mostly assigned sequentially and updates tend to affect recent ones, so a batch touches few buckets.
    """
    as_str = key.cast("string")
    return coalesce(
        call_function("div", as_str.try_cast("bigint"), lit(KEYS_PER_RANGE)).cast(
            "string"
        ),
        as_str,
    )


@dataclass(frozen=True)
class _Commit:
    """Table state after a merge: the active slot and the index into ``schemas`` for each non-empty bucket."""

    n_buckets: int
    schemas: list[str] = field(default_factory=list)
    buckets: list[list[int]] = field(default_factory=list)


class BucketedTable:
    """A table partitioned into hash buckets of ``placed_by``, which must be derived from the key alone.

    A batch's buckets can thus be computed without a table scan, and a merge reads and writes only those, once.
    Each bucket has two blue/green slots (``bucket_side``). A merge writes the inactive slots and activates them
    all in one commit, so an interrupted run leaves the table unchanged. Concurrent merges are not supported.

    The bucket count is set by the first write and defaults to ``spark.sql.shuffle.partitions``. A table with fewer
    than ``least_buckets`` is fully rewritten into that many on its next merge. Schema evolution supports added
    columns and widened types; untouched buckets are cast to the current schema on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        placed_by: Column,
        n_buckets: int | None = None,
        least_buckets: int = 1,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self._rows = HadoopPath(spark, path) / "rows"
        self._commits = CommitLog(HadoopPath(spark, path) / "commits")
        defaults = {
            "n_buckets": n_buckets
            or int(spark.conf.get("spark.sql.shuffle.partitions"))
        }
        self.n_buckets = max(
            (self._commits.latest() or defaults)["n_buckets"], least_buckets
        )
        self._bucket = pmod(xxhash64(placed_by), lit(self.n_buckets))

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given buckets."""
        commit = self._last_commit()
        schema_paths = defaultdict(list)
        if buckets is not None and commit.n_buckets != self.n_buckets:
            return self.read().filter(self._bucket.isin(list(buckets)))
        for bucket, slot, version in commit.buckets:
            if buckets is None or bucket in buckets:
                schema_paths[commit.schemas[version]].append(
                    f"{self._rows}/{_BUCKET}={bucket}/{_SIDE}={slot}"
                )
        dfs = [
            self._scan(StructType.fromJson(json.loads(schema)), paths)
            for schema, paths in schema_paths.items()
        ]
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_empty_df(self.spark, self.schema)
        )

    def buckets_of(self, keys: DataFrame) -> set[int]:
        """Return the bucket IDs for the given keys without reading the table."""
        bucket_ids = keys.select(self._bucket).distinct()
        return {bucket for (bucket,) in collect_bounded(bucket_ids, "buckets")}

    def create(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._replace(set(range(self.n_buckets)), df)

    def merge(
        self,
        updates: DataFrame,
        keys: DataFrame,
        buckets: Collection[int] | None = None,
    ) -> None:
        """Delete the stored rows that match ``keys`` and insert ``updates``, whose keys must all be in ``keys``.

        Key matching is null-safe and the merge is idempotent. Pass the keys' ``buckets`` if already known.
        """
        if self._last_commit().n_buckets != self.n_buckets:
            self.create(
                filter_by_keys(self.read(), keys, "left_anti").unionByName(updates)
            )
        elif buckets := set(self.buckets_of(keys) if buckets is None else buckets):
            self._replace(
                buckets,
                filter_by_keys(self.read(buckets), keys, "left_anti").unionByName(
                    updates
                ),
            )

    def _last_commit(self) -> _Commit:
        return _Commit(**(self._commits.latest() or {"n_buckets": self.n_buckets}))

    def _scan(self, file_schema: StructType, paths: list[str]) -> DataFrame:
        df = self.spark.read.schema(file_schema).parquet(*paths)
        values = (
            column(c.name) if c.name in file_schema.names else lit(None)
            for c in self.schema
        )
        fields = zip(values, self.schema.toNullable(), strict=True)
        return df.select(
            *(
                value.cast(target.dataType).alias(target.name)
                for value, target in fields
            )
        )

    def _replace(self, buckets: set[int], df: DataFrame) -> None:
        commit = self._last_commit()
        metrics = Observation()
        to_second_slot = {
            bucket
            for bucket, slot, _ in commit.buckets
            if bucket in buckets and slot == 0
        }
        bucketed = df.withColumn(_BUCKET, self._bucket).repartition(
            len(buckets), _BUCKET
        )
        bucketed = bucketed.withColumn(
            _SIDE, col(_BUCKET).isin(to_second_slot).cast("int")
        )
        writer = bucketed.observe(
            metrics, to_json(collect_set(_BUCKET)).alias("buckets")
        ).write.mode("overwrite")
        writer = writer.options(**PARQUET_OPTIONS).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(_BUCKET, _SIDE).parquet(str(self._rows))

        schemas = list(dict.fromkeys([*commit.schemas, self.schema.json()]))
        version = schemas.index(self.schema.json())
        entries = [entry for entry in commit.buckets if entry[0] not in buckets]
        entries += [
            [bucket, int(bucket in to_second_slot), version]
            for bucket in json.loads(metrics.get["buckets"])
        ]
        self._commits.add(asdict(_Commit(self.n_buckets, schemas, sorted(entries))))
