"""Jobs that reshape the decoded, typed feeds: flattening, row numbering, exploding and re-nesting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedloom.functions.names import (
    child_table_name,
    foreign_key_column,
    ordinal_column,
)
from feedloom.operators import nesting, tables
from feedloom.operators.ordinals import with_ordinal
from feedloom.plans.merge import latest_rows
from feedloom.plans.transform import transform_table
from feedloom.queries import output_folder
from feedloom.rules import Rules
from feedloom.session import map_concurrently
from feedloom.sinks.destination import with_stored_names
from feedloom.sinks.sheets import SHEET_ROWS
from feedloom.sinks.tables import write_table
from feedloom.sources.landed import read_orders_with, read_table
from feedloom.workspace import stage


def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders with structs flattened into top-level columns and arrays dropped."""
    return tables.drop_arrays(
        tables.flatten_structs(read_table(spark, data_dir, "order_records"), "_")
    )


def parent_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer snapshots as a flat parent table with arrays dropped and column names normalized."""
    flattened_df = tables.flatten_structs(
        read_table(spark, data_dir, "person_snapshots")
    )
    return tables.normalize_columns(tables.drop_arrays(flattened_df))


def objects_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders with the customer struct serialized as a JSON string."""
    orders = read_table(spark, data_dir, "order_records")
    return tables.objects_to_json(orders.select("seq", "order_id", "note", "customer"))


def row_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order row a zero-based row number in arrival order."""
    return with_ordinal(
        read_table(spark, data_dir, "order_records").select("seq", "order_id"),
        "row_uid",
    )


def explode_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all order rows into order lines, with the order ID as the foreign key."""
    foreign_key = col("order_id").alias(foreign_key_column("order"))
    fields = ("line_no", "product_code", "quantity", "price", "ship_date")
    lines = nesting.explode_children(
        read_orders_with(spark, data_dir, *fields), "products", "seq", foreign_key
    )
    return lines.select("seq", "position", "order_row_id", *fields)


def link_by_ordinal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the keyless visits with a row number as surrogate key, and return their steps referencing that key."""
    visit_uid = ordinal_column("visit")
    numbered_df = with_ordinal(read_table(spark, data_dir, "visit_records"), visit_uid)
    visits = write_table(numbered_df, output_folder(spark, output_dir, "visits"))
    steps = nesting.explode_children(
        visits, "steps", col(visit_uid).alias("visit_row_id")
    )
    return with_ordinal(steps, "step_uid", ["visit_row_id", "position"]).select(
        "step_uid",
        "visit_row_id",
        "kind",
        "duration",
        nesting.count_non_null_elements("answers").alias("n_answers"),
    )


def scalar_array_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode order tags and customer phone numbers into child rows instead of dropping them."""

    def explode_values(source_table: str, parent: str, array_column: str) -> DataFrame:
        foreign_key = col(f"{parent}_id").alias("parent_row_id")
        child_df = nesting.explode_children(
            read_table(spark, data_dir, source_table), array_column, "seq", foreign_key
        )
        table_name = lit(child_table_name(parent, array_column)).alias("table_name")
        return child_df.select(table_name, "seq", "position", "parent_row_id", "value")

    return explode_values("order_records", "order", "tags").union(
        explode_values("person_snapshots", "person", "phones")
    )


def renest_family(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest orders as three flat tables, then rebuild the nested orders from those tables alone."""
    folder = output_folder(spark, output_dir, "order-family")
    orders = read_table(spark, data_dir, "order_records").select(
        "seq", "order_id", "state", "total_amount", "products"
    )
    family = with_stored_names(
        nesting.split_table(stage(latest_rows(orders, "order_id"), "orders"), "order")
    )
    headers, lines, charges = map_concurrently(
        spark, lambda name: write_table(family[name], f"{folder}/{name}"), family
    )

    lines = nesting.nest_children(
        lines, "order_products", ordinal_column("order_products"), charges, "charges"
    )
    return nesting.nest_children(headers, "order", "order_id", lines, "products").drop(
        "seq"
    )


def clean_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the cleaning rules to the decoded orders, using explicit date columns, and return the root table.

    If any order has no ID, the table also includes a row number as the join key for order lines.
    """
    rules = Rules(date_columns=("order_date", "delivery_date"))
    family = transform_table(
        read_table(spark, data_dir, "order_records"), "order", rules=rules
    )
    return tables.normalize_columns(family["order"])


def cap_rows(spark: SparkSession, data_dir: str, limit: int = SHEET_ROWS) -> DataFrame:
    """Return the earliest order lines up to ``limit`` (one spreadsheet by default), flagging any truncation."""
    orders = read_orders_with(spark, data_dir, "product_code", "quantity")
    lines = nesting.explode_children(orders, "products", "seq", "order_id")
    projected_df = lines.select(
        "seq", "position", "order_id", "product_code", "quantity"
    )
    return tables.cap_rows(projected_df, limit, ["seq", "position"])
