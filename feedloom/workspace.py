"""Stage intermediate tables in the shared directory configured by ``spark.checkpoint.dir``.

Results read by several jobs are materialized once as Parquet. Unlike a cache, a staged table survives
executor loss, and each reader scans only the columns and partitions that it needs.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from feedloom.errors import ResourceUnavailableError
from feedloom.files import PARQUET_OPTIONS, HadoopPath


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="feedloom-")


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not is_local_mode(spark):
        raise ResourceUnavailableError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_root()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_root(spark)}/feedloom-{label}-{uuid.uuid4().hex}"


class Scratch:
    """A temporary directory for one run's intermediate tables.

    When used as a context manager, it is deleted on exit. Otherwise it is deleted when the application
    ends, so results returned as lazy DataFrames remain readable.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._folder = HadoopPath(spark, new_folder(spark, "scratch"))
        self._folder.make_folder()
        file_system, path = self._folder.handles()
        file_system.deleteOnExit(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info) -> None:
        file_system, path = self._folder.handles()
        file_system.cancelDeleteOnExit(path)
        file_system.delete(path, True)

    def path(self, label: str) -> str:
        return f"{self._folder}/{label}-{uuid.uuid4().hex}"

    def stage(
        self, df: DataFrame, label: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back."""
        path = self.path(label)
        df.write.options(**PARQUET_OPTIONS).partitionBy(*partition_by).parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` and keep the result until the application ends."""
    return Scratch(df.sparkSession).stage(df, label)
