"""Profiles and audits of the landed feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from feedloom.functions.dates import parse_date
from feedloom.operators import records
from feedloom.operators.dedup import keep_first
from feedloom.operators.nesting import explode_children
from feedloom.quality import (
    anomalies,
    deliveries,
    integrity,
    profiles,
    revisions,
    rule_audits,
)
from feedloom.queries import HISTORY, output_folder
from feedloom.sources.landed import (
    read_orders_with,
    read_records,
    read_responses,
    read_table,
)
from feedloom.sources.responses import scan_responses


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null ratios per entity and column, flagging the columns that a sync would drop."""
    return records.null_profile(read_records(spark, data_dir))


def sampled_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each entity's columns and null ratios using a deterministic 10% sample."""
    return profiles.sampled_null_profile(read_records(spark, data_dir))


def shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each entity's top-level fields by the JSON types of all their values."""
    return profiles.shape_profile(read_records(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count to help identify keys and constants."""
    return profiles.column_cardinality(read_records(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns that are added, removed or change type in each feed, by month."""
    return profiles.schema_drift(read_records(spark, data_dir))


def key_candidate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that deduplicating on each candidate key would drop."""
    return rule_audits.key_candidate_audit(read_records(spark, data_dir))


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns that name-based date inference would null out or miss."""
    return rule_audits.date_parse_audit(read_records(spark, data_dir))


def unnest_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what unnesting each array into a child table would drop or fail to link to a unique parent."""
    return rule_audits.unnest_loss_audit(read_records(spark, data_dir))


def record_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell that changed between consecutive deliveries of the same record."""
    return deliveries.change_log(read_records(spark, data_dir))


def record_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each entity's records by anomaly score and list the reasons."""
    scores = anomalies.anomaly_scores(read_records(spark, data_dir))
    return scores.select("seq", "entity", "score", "review_rank", "reasons")


def replay_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders delivered more than once and the effect of keeping only the first delivery."""
    orders = read_table(spark, data_dir, "order_records")
    return deliveries.replay_conflicts(orders, "order_id", ["total_amount", "products"])


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order arrival lag per branch and count the orders that the lookback window would miss."""
    return deliveries.lateness_stats(
        read_table(spark, data_dir, "order_records"),
        parse_date("order_date"),
        "filial_id",
    )


def window_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each branch's order count per window with its trend, flagging unusually low volumes."""
    orders = read_table(spark, data_dir, "order_records").filter(isnotnull("order_id"))
    order_dates = orders.select(
        "order_id", "seq", "filial_id", parse_date("order_date").alias("day")
    )
    trend = deliveries.volume_trend(
        keep_first(order_dates, ["order_id"]), col("day"), "filial_id", HISTORY
    )
    return trend.withColumnRenamed("n_rows", "n_orders")


def approx_response_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response size quantiles per entity to help choose window lengths."""
    return deliveries.response_sizes(scan_responses(read_responses(spark, data_dir)))


def approx_frequent_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the orders, customers, branches and products that each account for about 1% or more of order lines."""
    parent_keys = ["order_id", "person_id", "filial_id"]
    lines = explode_children(
        read_orders_with(spark, data_dir, "product_code"), "products", *parent_keys
    )
    hot_keys = integrity.frequent_values(lines, [*parent_keys, "product_code"])
    return hot_keys.withColumnsRenamed(
        {"approx_rows": "approx_lines", "n_rows": "n_lines"}
    )


def reference_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan values for each foreign key between two feeds."""
    orders = read_orders_with(spark, data_dir, "product_code")
    returns, payments, visits, products = (
        read_table(spark, data_dir, f"{feed}_records")
        for feed in ("return", "cashin", "visit", "product")
    )
    person_checks = integrity.check_referential_integrity(
        read_table(spark, data_dir, "person_snapshots").select("person_id"),
        {
            "order_person": orders.select("person_id"),
            "visit_person": visits.select("person_id"),
        },
    )
    order_checks = integrity.check_referential_integrity(
        orders.select("order_id"),
        {
            "return_order": returns.select("order_id"),
            "cashin_order": payments.select("order_id"),
        },
    )
    product_checks = integrity.check_referential_integrity(
        products.select("code"),
        {"line_product": explode_children(orders, "products").select("product_code")},
    )
    return person_checks.union(order_checks).union(product_checks)


def order_revision_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_before: date = date(2025, 7, 1),
) -> DataFrame:
    """Train and save a revision model, then return each newer order's predicted risk and actual outcome."""
    orders = read_orders_with(spark, data_dir, "line_no")
    return revisions.revision_risk(
        orders, train_before, output_folder(spark, output_dir, "revision-model")
    )
