"""Reports over the landed trade feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.queries import output_folder
from feedloom.reports import customers, sales, stock
from feedloom.sinks.tables import write_table
from feedloom.sources.feeds import filter_run_responses
from feedloom.sources.landed import read_orders_with, read_responses, read_table
from feedloom.sources.registry import Entity
from feedloom.sources.responses import explode_records, scan_responses


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def monthly_active_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly revenue of active orders from raw responses, which include failures and replays."""
    responses = filter_run_responses(
        read_responses(spark, data_dir), [Entity("order", dated=True)]
    )
    return sales.monthly_revenue(explode_records(scan_responses(responses)))


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose total does not match the sum of their lines."""
    return sales.total_mismatches(
        read_orders_with(spark, data_dir, "quantity", "price")
    )


def order_line_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order line fact table with point-in-time product group, list price and customer region."""
    orders = read_orders_with(spark, data_dir, "product_code", "quantity", "price")
    facts = sales.line_facts(
        orders, *_read_tables(spark, data_dir, "product_records", "person_snapshots")
    )
    return write_table(facts, output_folder(spark, output_dir, "order-line-facts"))


def product_sales_and_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and returns by product and month."""
    return sales.sales_and_returns(
        *_read_tables(spark, data_dir, "order_records", "return_records")
    )


def order_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order as paid, partly paid, unpaid or overpaid."""
    return sales.payment_status(
        *_read_tables(spark, data_dir, "order_records", "cashin_records")
    )


def visit_order_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shop visits that converted to an order within three days, by agent and month."""
    return sales.visit_conversion(
        *_read_tables(spark, data_dir, "visit_records", "order_records")
    )


def latest_stock_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stock count and its cost per warehouse and product."""
    return stock.stock_on_hand(read_table(spark, data_dir, "stock_balance_records"))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers added, removed or changed since the previous snapshot."""
    return customers.latest_changes(read_table(spark, data_dir, "person_snapshots"))


def snapshot_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's version history with validity date ranges (SCD Type 2)."""
    history = customers.version_history(read_table(spark, data_dir, "person_snapshots"))
    return write_table(history, output_folder(spark, output_dir, "customer-history"))


def person_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer's top-level head office, flagging dangling references and cycles."""
    return customers.head_offices(read_table(spark, data_dir, "person_snapshots"))


def person_key_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate customers with different IDs by their shared codes and tax numbers."""
    return customers.duplicate_clusters(read_table(spark, data_dir, "person_snapshots"))
