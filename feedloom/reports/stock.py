"""Reports on stock counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, isnotnull

from feedloom.functions.dates import parse_date
from feedloom.operators.dedup import keep_last

_STOCK_KEYS = ["filial_id", "warehouse_code", "product_code"]


def stock_on_hand(balances: DataFrame) -> DataFrame:
    """Return the quantity and value at cost on the latest balance date per branch, warehouse and product.

    The feed has no key, so rows are deduplicated on all columns except the ingestion metadata.
    """
    deduped = (
        balances.drop("seq", "received_at")
        .dropna(subset=["warehouse_code", "product_code"])
        .distinct()
    )
    daily_totals = deduped.groupBy(
        *_STOCK_KEYS, parse_date("balance_date").alias("balance_day")
    ).agg(
        count("*").alias("n_counts"),
        expr("nvl(sum(quantity), 0) AS quantity"),
        expr("nvl(sum(quantity * input_price), 0) AS stock_value"),
    )
    return keep_last(
        daily_totals.filter(isnotnull("balance_day")), _STOCK_KEYS, ["balance_day"]
    )
