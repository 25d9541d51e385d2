"""Streaming jobs and readers for their output."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, octet_length
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from feedloom.files import PARQUET_OPTIONS, HadoopPath
from feedloom.functions.dates import truncate_to_hour, month_partition_key
from feedloom.operators.dedup import keep_first
from feedloom.operators.records import parse_log_records
from feedloom.plans.merge import CurrentFamily
from feedloom.quality.profiles import column_registry
from feedloom.sinks.bucketed import BucketedTable, key_range_id
from feedloom.sources.responses import (
    Landing,
    has_failed,
    scan_responses,
    unpack_responses,
)
from feedloom.workspace import Scratch

_SCHEMA_FILE = "schema.json"


def _checkpointed_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    return stream_df.writeStream.option("checkpointLocation", f"{path}/checkpoint")


def _upsert_into_table(
    agg_df: DataFrame, key_cols: Sequence[str], bucket_expr: Column, path: str
) -> DataStreamWriter:
    """Upsert the groups of a streaming aggregation that changed in each micro-batch.

    The write is idempotent: a batch replayed after a restart produces the same aggregates.
    """
    schema_file = HadoopPath(agg_df.sparkSession, path) / _SCHEMA_FILE
    if not schema_file.exists():
        schema_file.create_text(agg_df.schema.json())

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with Scratch(spark) as scratch:
            batch_df = scratch.stage(batch_df, "batch")
            BucketedTable(spark, f"{path}/table", batch_df.schema, bucket_expr).merge(
                batch_df, batch_df.select(*key_cols)
            )

    return (
        _checkpointed_writer(agg_df, path)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )


def read_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current results of the aggregation job that writes to ``path``."""
    schema = StructType.fromJson(
        json.loads((HadoopPath(spark, path) / _SCHEMA_FILE).read_text())
    )
    return BucketedTable(spark, f"{path}/table", schema, placed_by=lit(None)).read()


def ingest_responses(responses: DataFrame, path: str) -> DataStreamWriter:
    """Append records, receipts and quarantined responses to one landing table in a single commit.

    Spark's file sink logs the files of each committed batch, and readers see only those files.
    """
    writer = (
        _checkpointed_writer(unpack_responses(responses), path)
        .format("parquet")
        .partitionBy("part")
    )
    return writer.options(**PARQUET_OPTIONS, path=f"{path}/table")


def read_stored_landing(spark: SparkSession, path: str) -> Landing:
    """Read the landing table that :func:`ingest_responses` writes under ``path``."""
    return Landing.read(spark, f"{path}/table")


def feed_health(responses: DataFrame, path: str) -> DataStreamWriter:
    """Maintain response, failure, record and byte counts per entity and fetch hour."""
    hourly_groups = scan_responses(responses).groupBy(
        "entity", truncate_to_hour("fetched_at").alias("hour_start")
    )
    metrics_df = hourly_groups.agg(
        count("*").alias("n_responses"),
        count_if(has_failed()).alias("n_failed"),
        count_if(col("outcome") == "empty").alias("n_empty"),
        F.sum("n_records").alias("n_records"),
        F.sum(coalesce(octet_length("body"), lit(0))).alias("body_bytes"),
    )
    return _upsert_into_table(
        metrics_df, ["entity", "hour_start"], month_partition_key("hour_start"), path
    )


def schema_watch(log: DataFrame, path: str) -> DataStreamWriter:
    """Track every column and JSON type in a log. New ones are added as rows, so schema drift needs no restart."""
    registry_df = column_registry(parse_log_records(log))
    return _upsert_into_table(
        registry_df, ["entity", "column_name", "json_kind"], col("entity"), path
    )


def first_deliveries(deliveries: DataFrame, path: str, key: str) -> DataStreamWriter:
    """Deduplicate by ``key`` across batches, keeping the row with the lowest ``seq`` and adding ``n_deliveries``."""
    deduplicated_df = keep_first(deliveries, [key], n_deliveries=count("*"))
    return _upsert_into_table(deduplicated_df, [key], key_range_id(col(key)), path)


def current_family(
    deliveries: DataFrame,
    path: str,
    open_family: Callable[[SparkSession], CurrentFamily],
) -> DataStreamWriter:
    """Upsert into a table family, keeping the row with the highest ``seq`` per key across batches.

    Doesn't use Spark's state store; see :meth:`CurrentFamily.merge_newer`.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        open_family(batch_df.sparkSession).merge_newer(batch_df)

    return _checkpointed_writer(deliveries, path).foreachBatch(upsert_batch)
