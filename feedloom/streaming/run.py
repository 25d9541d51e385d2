"""Helpers for reading streaming sources, running streaming jobs and replaying stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from feedloom.files import HadoopPath, CommitLog
from feedloom.functions.names import column
from feedloom.operators.ordinals import compute_range_boundaries
from feedloom.session import session_settings

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# State that is never evicted must be stored on disk rather than on the executor heap.
LARGE_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Recursively read the Parquet files under ``path`` as a stream with an explicit schema."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return (
        spark.readStream.schema(schema)
        .options(**rate_limit_options, recursiveFileLookup=True)
        .parquet(path)
    )


def process_available_data(
    spark: SparkSession, job: DataStreamWriter, settings: dict[str, str] | None = None
) -> None:
    """Run a job until it has processed all available data. ``settings`` apply only to this job."""
    with session_settings(spark, settings or {}):
        query = job.trigger(availableNow=True).start()
    query.awaitTermination()


def follow(
    spark: SparkSession,
    job: DataStreamWriter,
    interval_seconds: float,
    settings: dict[str, str] | None = None,
) -> None:
    """Run a job until it is stopped, polling for new files every ``interval_seconds``."""
    with session_settings(spark, settings or {}):
        query = job.trigger(
            processingTime=f"{round(1_000 * interval_seconds)} milliseconds"
        ).start()
    query.awaitTermination()


def replay(
    tables: Sequence[DataFrame],
    job: Callable[..., DataStreamWriter],
    path: str,
    order: str = "seq",
    n_deliveries: int = 3,
    settings: dict[str, str] | None = None,
) -> None:
    """Replay stored tables through a streaming job, for example to backfill its output tables.

    Rows are copied unchanged to input directories under ``path``, in batches ordered by the non-null integer column
    ``order``. After each batch, ``job(*streams, path)`` resumes from its checkpoint, catches up and stops, like a
    scheduled run. Replaying to the same path resumes from the last offset and delivers only later rows.

    The number of state partitions is fixed at ``spark.sql.shuffle.partitions`` when a job first starts. Set it for
    the eventual state size, either in the session or in ``settings``.
    """
    spark = tables[0].sparkSession
    input_dirs = [
        HadoopPath(spark, f"{path}/inbox/{index}") for index in range(len(tables))
    ]
    delivery_log = CommitLog(HadoopPath(spark, path) / "deliveries")

    def process_delivery(
        delivery_id: int, after: list[int | None], up_to: list[int | None]
    ) -> None:
        for table, input_dir, start_offset, end_offset in zip(
            tables, input_dirs, after, up_to, strict=True
        ):
            if not (input_dir / str(delivery_id) / "_complete").exists():
                batch_df = _filter_after_offset(table, order, start_offset).filter(
                    column(order) <= end_offset
                )
                batch_df.write.mode("overwrite").parquet(f"{input_dir}/{delivery_id}")
                (input_dir / str(delivery_id) / "_complete").create_text("")
        streams = [
            read_parquet_stream(spark, str(input_dir), table.schema)
            for table, input_dir in zip(tables, input_dirs, strict=True)
        ]
        process_available_data(spark, job(*streams, path), settings)

    # Deliveries are logged before they run, so the last one may be incomplete.
    if last_delivery := delivery_log.latest():
        process_delivery(delivery_log.count(), **last_delivery)
    offsets = last_delivery["up_to"] if last_delivery else [None] * len(tables)
    boundaries = [
        _get_batch_boundaries(table, order, offset, n_deliveries)
        for table, offset in zip(tables, offsets, strict=True)
    ]
    for end_offsets in map(list, zip(*boundaries, strict=True)):
        if end_offsets != offsets or not delivery_log.count():
            delivery_log.add({"after": offsets, "up_to": end_offsets})
            process_delivery(delivery_log.count(), offsets, end_offsets)
            offsets = end_offsets


def _filter_after_offset(table: DataFrame, order: str, offset: int | None) -> DataFrame:
    return table if offset is None else table.filter(column(order) > offset)


def _get_batch_boundaries(
    table: DataFrame, order: str, offset: int | None, n_batches: int
) -> list[int | None]:
    """Return the inclusive end offsets of ``n_batches`` batches of rows after ``offset``. Batches may be empty."""
    remaining_df = _filter_after_offset(table, order, offset)
    n_rows, max_offset = remaining_df.agg(count("*"), F.max(column(order))).first()
    boundaries = [
        min(int(boundary), max_offset)
        for boundary in compute_range_boundaries(remaining_df, order, n_batches, n_rows)
    ]
    boundaries = [
        boundary for boundary in boundaries if offset is None or boundary > offset
    ]
    return boundaries + [max_offset if n_rows else offset] * (
        n_batches - len(boundaries)
    )
