"""Jobs that plan feed requests and read their responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, to_json
from pyspark.sql.types import StructType

from feedloom.functions import json_values as J
from feedloom.functions.dates import parse_timestamp
from feedloom.operators.ordinals import with_ordinal, with_ordinal_per_entity
from feedloom.operators.records import ARRIVAL_ORDER_COLUMNS, field
from feedloom.operators.schema import count_types, infer_schemas, read_typed
from feedloom.operators.tables import with_unique_column_names
from feedloom.plans.backfill import backfill
from feedloom.plans.extract import extract, in_windows, window_coverage
from feedloom.plans.resume import RecordStore
from feedloom.queries import HISTORY, RECENT, output_folder
from feedloom.sinks.tables import write_table
from feedloom.sources.feeds import FULL, LOOKBACK, filter_run_responses
from feedloom.sources.landed import read_entities, read_responses, read_table
from feedloom.sources.registry import Entity, dated, snapshot_entities
from feedloom.sources.responses import Landing, explode_records, scan_responses
from feedloom.sources.windows import Period, plan_requests, format_request_date


def date_windows(
    spark: SparkSession, data_dir: str, full: Period = HISTORY, recent: Period = RECENT
) -> DataFrame:
    """Plan each branch's requests for a full run and a lookback run, with dates in the request format."""
    entities = read_entities(spark, data_dir)
    branches = (
        read_table(spark, data_dir, "feed_responses").select("filial_id").distinct()
    )

    def build_requests(run_mode: str, period: Period) -> DataFrame:
        date_columns = (
            format_request_date(name).alias(name) for name in ("date_begin", "date_end")
        )
        requests = plan_requests(branches, entities, period)
        return requests.select(
            lit(run_mode).alias("run_mode"),
            "filial_id",
            "entity",
            "window_no",
            *date_columns,
        )

    return build_requests(FULL, full).union(build_requests(LOOKBACK, recent))


def snapshot_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return numbered records for each snapshot entity. Entities with a failed response are logged and skipped."""
    entities = snapshot_entities(read_entities(spark, data_dir))
    responses = filter_run_responses(read_responses(spark, data_dir), entities)
    records = extract(
        responses, entities, output_folder(spark, output_dir, "snapshots")
    ).records(entities)
    return with_ordinal_per_entity(records, "record_no", ARRIVAL_ORDER_COLUMNS).select(
        "entity",
        "record_no",
        "response_id",
        "position",
        field("state", "string").alias("state"),
        size(J.member_names(col("record"))).alias("n_members"),
        to_json("record").alias("record_json"),
    )


def windowed_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = HISTORY,
) -> DataFrame:
    """Extract the records of every dated entity by window, and report window coverage and gaps."""
    entities = dated(read_entities(spark, data_dir))
    responses = in_windows(
        filter_run_responses(read_responses(spark, data_dir), entities), period
    )
    extraction = extract(
        responses, entities, output_folder(spark, output_dir, "windows")
    )
    return window_coverage(extraction.landing.receipts(), entities, period)


def lookback_scan(
    spark: SparkSession, data_dir: str, period: Period = RECENT
) -> DataFrame:
    """Return the orders dated within the lookback period, each with its request window number."""
    orders = read_table(spark, data_dir, "order_records").withColumn(
        "order_date", parse_timestamp("order_date")
    )
    order_day = col("order_date").cast("date")
    recent_df = orders.filter(period.contains(order_day))
    return recent_df.select(
        "seq",
        "order_id",
        "state",
        "order_date",
        period.window_of(order_day).alias("window_no"),
    )


def tolerant_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the records of valid responses, quarantine the other responses, and return each response's outcome."""
    landing = Landing.write(
        read_responses(spark, data_dir), output_folder(spark, output_dir, "landing")
    )
    return landing.receipts().select(
        "response_id", "entity", "date_begin", "outcome", "n_records"
    )


def unwrap_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode valid responses into records, each with the name of the envelope field that contained it."""
    return explode_records(scan_responses(read_responses(spark, data_dir))).select(
        "response_id",
        "position",
        "entity",
        "found_under",
        size(J.member_names(col("record"))).alias("n_members"),
        to_json("record").alias("record_json"),
    )


def union_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union all windows of the order feed into one numbered table, showing fields affected by schema drift.

    The written table has a typed column for every field that appears in any window.
    """
    entities = [Entity("order", dated=True)]
    folder = output_folder(spark, output_dir, "orders")
    records = extract(
        filter_run_responses(read_responses(spark, data_dir), entities),
        entities,
        f"{folder}/landing",
    ).records(entities)
    combined_df = with_ordinal(records, "row_no", ARRIVAL_ORDER_COLUMNS)
    schema = infer_schemas(count_types(records)).get("order", StructType())
    typed_df = read_typed(combined_df, schema, "row_no", "response_id", "date_begin")
    write_table(with_unique_column_names(typed_df), f"{folder}/combined")
    return combined_df.select(
        "row_no",
        "response_id",
        "date_begin",
        field("order_id", "integer").alias("order_id"),
        field("Total Amount", "number").alias("total_amount"),
        field("legacy_no", "string").alias("legacy_no"),
        field("delivery-zone", "string").alias("delivery_zone"),
        field("promo_code", "string").alias("promo_code"),
    )


def resume_extract_after_stop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_at: date = date(2025, 1, 1),
) -> DataFrame:
    """Extract dated entities up to ``stop_at``, resume from the stored files alone, and return counts per window."""
    entities = dated(read_entities(spark, data_dir))
    responses = filter_run_responses(read_responses(spark, data_dir), entities)
    path = output_folder(spark, output_dir, "record-store")
    RecordStore(spark, path).extract(responses, entities, stop_at=stop_at, n_steps=1)
    resumed_store = RecordStore(spark, path)
    resumed_store.extract(responses, entities, n_steps=1)
    return resumed_store.progress()


def backfill_failed_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the full run's failed windows from their retries, and return each gap with its outcome."""
    entities = dated(read_entities(spark, data_dir))
    gaps = backfill(
        read_responses(spark, data_dir),
        entities,
        output_folder(spark, output_dir, "backfill"),
    )
    return gaps.drop("date_end")
