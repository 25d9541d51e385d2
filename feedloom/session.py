"""Spark session configuration and helpers for running independent jobs concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 16
# Below this on-disk size, task startup overhead exceeds the processing time.
MIN_BYTES_PER_TASK = 64 * 2**10

_BYTES_PER_SPLIT = 8 * 2**20
_SETTINGS_LOCK = threading.RLock()

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even when an aggregation on the same key follows the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A response body can be several megabytes, and the default batch size is 4,096 rows.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Keep the last value of a duplicate key, as most JSON parsers do. Otherwise the record fails to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # A sync compiles a few classes per table, far more than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes building a plan ten times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("feedloom").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override runtime settings within a ``with`` block. A lock serializes these blocks across threads."""
    with _SETTINGS_LOCK:
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def _input_bytes(df: DataFrame) -> int:
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )


def tasks_for_small_input(*dfs: DataFrame) -> int | None:
    """Return a task count based on the DataFrames' input size, or None if there is already a split per core."""
    n_bytes = sum(map(_input_bytes, dfs))
    n_cores = dfs[0].sparkSession.sparkContext.defaultParallelism
    return (
        min(n_cores, max(2, n_bytes // MIN_BYTES_PER_TASK))
        if n_bytes < n_cores * _BYTES_PER_SPLIT
        else None
    )


def repartition_small_scan(df: DataFrame, *unique_columns: str) -> DataFrame:
    """Repartition a small file scan across cores, since processing JSON costs far more than shuffling it.

    A scan that is large enough to use all cores is returned unchanged, without a shuffle.
    """
    n_tasks = tasks_for_small_input(df)
    return df.repartition(n_tasks, *unique_columns) if n_tasks else df


def map_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Return ``job(item)`` for each item, submitting the Spark jobs concurrently from a thread pool.

    This lets small tables use the cores that a large one leaves idle. The jobs inherit the caller's job
    group and scheduler pool.
    """
    context = spark.sparkContext
    inherited_keys = (
        "spark.jobGroup.id",
        "spark.job.description",
        "spark.job.tags",
        "spark.scheduler.pool",
    )
    properties = {name: context.getLocalProperty(name) for name in inherited_keys}

    def set_local_properties() -> None:
        for name, value in properties.items():
            context.setLocalProperty(name, value)

    with ThreadPoolExecutor(
        MAX_CONCURRENT_JOBS, initializer=set_local_properties
    ) as pool:
        return list(pool.map(job, items))


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results."""
    return map_concurrently(spark, lambda step: step(), steps)
