"""Streaming jobs run by replaying the landed tables in batches, with a restart before each batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, lit, map_values, to_json, transform
from pyspark.sql.streaming import DataStreamWriter

from feedloom.functions import json_values as J
from feedloom.operators.records import field
from feedloom.queries import output_folder
from feedloom.queries.loads import current_orders
from feedloom.session import repartition_small_scan
from feedloom.sources.landed import read_table
from feedloom.streaming import jobs, matching
from feedloom.streaming.run import LARGE_STATE_SETTINGS, replay


@dataclass(frozen=True)
class StreamSpec:
    """A streaming job with its input tables, required columns and settings."""

    job: Callable[..., DataStreamWriter]
    inputs: Mapping[str, tuple[str, ...]]
    order: str = "seq"
    settings: dict[str, str] | None = None


def _build_order_upsert_writer(orders: DataFrame, path: str) -> DataStreamWriter:
    return jobs.current_family(
        orders, path, partial(current_orders, path=path, orders=orders)
    )


_PAYMENT_COLUMNS = ("seq", "cashin_id", "order_id", "state", "amount", "received_at")
_ORDER_COLUMNS = ("seq", "received_at", "state", "order_id")
STREAMS = {
    "ingest": StreamSpec(
        jobs.ingest_responses, {"feed_responses": ("*",)}, "response_id"
    ),
    "feed-health": StreamSpec(
        jobs.feed_health, {"feed_responses": ("*",)}, "response_id"
    ),
    "schema-watch": StreamSpec(jobs.schema_watch, {"feed_records": ("*",)}),
    "first-payments": StreamSpec(
        partial(jobs.first_deliveries, key="cashin_id"),
        {"cashin_records": _PAYMENT_COLUMNS},
        settings=LARGE_STATE_SETTINGS,
    ),
    "current-orders": StreamSpec(_build_order_upsert_writer, {"order_records": ("*",)}),
    "payment-match": StreamSpec(
        matching.match_payments,
        {"order_records": _ORDER_COLUMNS, "cashin_records": _PAYMENT_COLUMNS},
    ),
}


def _replay_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> str:
    """Replay unprocessed landed rows through the named job in :data:`STREAMS` and return its output folder."""
    spec = STREAMS[name]
    folder = output_folder(spark, output_dir, name)
    input_dfs = [
        read_table(spark, data_dir, table).select(*columns)
        for table, columns in spec.inputs.items()
    ]
    if spec.inputs.keys() & {"feed_responses", "feed_records"}:
        input_dfs = [repartition_small_scan(df, spec.order) for df in input_dfs]
    replay(input_dfs, spec.job, folder, spec.order, settings=spec.settings)
    return folder


def stream_response_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest a response stream into record and quarantine tables, and return the records."""
    folder = _replay_stream(spark, data_dir, output_dir, "ingest")
    child_counts = transform(map_values(J.members(col("record"))), J.count_objects)
    return (
        jobs.read_stored_landing(spark, folder)
        .records()
        .select(
            "response_id",
            "position",
            "entity",
            "fetched_at",
            field("state", "string").alias("state"),
            aggregate(child_counts, lit(0), lambda acc, n: acc + n).alias("n_children"),
            to_json("record").alias("record_json"),
        )
    )


def stream_feed_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly response, failure and record counts per entity from a response stream."""
    return jobs.read_stored_table(
        spark, _replay_stream(spark, data_dir, output_dir, "feed-health")
    )


def stream_schema_watch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a registry of the columns and types observed in a stream of schemaless records."""
    return jobs.read_stored_table(
        spark, _replay_stream(spark, data_dir, output_dir, "schema-watch")
    )


def stream_dedup_first(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate a payment stream that contains replays, keeping the first occurrence of each payment."""
    return jobs.read_stored_table(
        spark, _replay_stream(spark, data_dir, output_dir, "first-payments")
    )


def stream_upsert_family(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert orders and their lines from a stream and return the lines. Orders without lines get position -1."""
    folder = _replay_stream(spark, data_dir, output_dir, "current-orders")
    store = current_orders(spark, folder, read_table(spark, data_dir, "order_records"))
    lines = store.children.read().selectExpr(
        "order_row_id AS order_id", "position", "product_code", "quantity"
    )
    return (
        store.parents.read()
        .join(lines, "order_id", "left")
        .fillna(-1, "position")
        .select(
            "order_id", "position", "seq", "total_amount", "product_code", "quantity"
        )
    )


def stream_order_payment_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the payment and order streams, matching payments to orders received up to 30 days earlier."""
    return matching.read_stored_pairs(
        spark, _replay_stream(spark, data_dir, output_dir, "payment-match")
    )
