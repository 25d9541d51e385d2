"""Readers for the landing zone: a directory with one Parquet table per feed, each named ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators.records import parse_log_records
from feedloom.session import repartition_small_scan
from feedloom.sources.catalog import LISTING_SCHEMA
from feedloom.sources.registry import Entity, read_registry
from feedloom.sources.responses import RESPONSE_SCHEMA

# Ingestion metadata added to each decoded record: arrival sequence number, received timestamp and requested branch.
_LANDING_METADATA_SCHEMA = "seq bigint, received_at timestamp_ntz, filial_id bigint"
_ADDRESS_TYPE = "struct<region: string, city: string>"
_ORDER_LINE_FIELDS = {
    "line_no": "int",
    "product_code": "string",
    "quantity": "double",
    "price": "double",
    "ship_date": "string",
    "charges": "array<struct<kind: string, rate: double>>",
}


def _order_schema(*line_fields: str) -> str:
    line_ddl = ", ".join(f"{name}: {_ORDER_LINE_FIELDS[name]}" for name in line_fields)
    return f"""{_LANDING_METADATA_SCHEMA}, order_id bigint, person_id bigint, state string, total_amount double,
        order_date string, delivery_date string,
        customer struct<name: string, address: {_ADDRESS_TYPE}, terms: struct<priority: string, due_days: int>>,
        updated_by string, note string, tags array<string>, products array<struct<{line_ddl}>>"""


SCHEMAS = {
    "feed_entities": "entity string, entity_no int, dated boolean, endpoint string",
    "feed_responses": RESPONSE_SCHEMA,
    "feed_records": f"{_LANDING_METADATA_SCHEMA}, entity string, payload string",
    "order_records": _order_schema(*_ORDER_LINE_FIELDS),
    "return_records": f"""{_LANDING_METADATA_SCHEMA}, return_id bigint, order_id bigint, state string, return_date string,
        reason string, products array<struct<product_code: string, quantity: double, price: double>>""",
    "cashin_records": f"""{_LANDING_METADATA_SCHEMA}, cashin_id bigint, order_id bigint, person_id bigint, state string,
        cashin_date string, amount double, payment_type string, posted boolean, note string""",
    "visit_records": f"""{_LANDING_METADATA_SCHEMA}, person_id bigint, visit_date string, agent_code string,
        steps array<struct<kind: string, duration: int, answers: array<struct<question: string, reply: string>>>>""",
    "stock_balance_records": f"""{_LANDING_METADATA_SCHEMA}, warehouse_code string, product_code string, balance_date string,
        batch_no string, quantity double, input_price double""",
    "person_snapshots": f"""seq bigint, snapshot_date date, person_id bigint, parent_person_id bigint, code string,
        tax_no string, person_name string, state string, address {_ADDRESS_TYPE}, phones array<string>""",
    "product_records": """seq bigint, code string, product_name string, state string, group_name string,
        prices array<struct<begin_date: string, price: double>>""",
    "stored_tables": LISTING_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_orders_with(
    spark: SparkSession, data_dir: str, *line_fields: str
) -> DataFrame:
    """Read the decoded orders, pruning each order line to ``line_fields``.

    Spark's automatic nested schema pruning doesn't apply when a query checks an array element for null.
    """
    return spark.read.schema(_order_schema(*line_fields)).parquet(
        f"{data_dir}/order_records.parquet"
    )


def read_entities(spark: SparkSession, data_dir: str) -> list[Entity]:
    """Read the entities from the feed registry."""
    return read_registry(read_table(spark, data_dir, "feed_entities"))


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed HTTP responses from all runs."""
    return repartition_small_scan(
        read_table(spark, data_dir, "feed_responses"), "response_id"
    )


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of raw JSON payloads from the daily pulls, one payload per row."""
    return repartition_small_scan(read_table(spark, data_dir, "feed_records"), "seq")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payload log and parse it into records."""
    return parse_log_records(read_log(spark, data_dir))
