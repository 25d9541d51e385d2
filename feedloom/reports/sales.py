"""Reports on orders, returns, payments and visit conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    exists,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    transform,
    trunc,
    when,
)

from feedloom.bounded import broadcast_if_small
from feedloom.functions import json_values as J
from feedloom.functions.dates import month_label, parse_date
from feedloom.functions.digests import comparison_key
from feedloom.operators import records as R
from feedloom.operators.asof import lookup_as_of
from feedloom.operators.dedup import keep_first, keep_last
from feedloom.operators.nesting import count_non_null_elements, explode_children
from feedloom.operators.tables import is_active
from feedloom.workspace import stage

TOTAL_TOLERANCE = 0.01
CONVERSION_DAYS = 3


def get_booked_documents(
    documents: DataFrame, key: str, *columns: str | Column
) -> DataFrame:
    """Return the first record received for each non-null key, if that record is active.

    The input is pruned to the key and ``columns`` before the shuffle.
    """
    rows = documents.filter(isnotnull(key)).select(
        key, "seq", is_active().alias("_active"), *columns
    )
    return keep_first(rows, [key]).filter("_active").drop("seq", "_active")


def _sum_or_zero(value: Column | str) -> Column:
    return coalesce(F.sum(value), lit(0))


def _array_sum(values: Column) -> Column:
    return coalesce(
        aggregate(array_compact(values), lit(0.0), lambda acc, x: acc + x), lit(0.0)
    )


def monthly_revenue(records: DataFrame) -> DataFrame:
    """Aggregate monthly orders, lines and revenue directly from schemaless records that may contain duplicates.

    Keeps the first record received per ``order_id``, then excludes inactive orders unless all are inactive.
    Each record is reduced to four scalar values before the only large shuffle.
    """
    record = col("record")
    products = J.member(record, "products")

    def compute_line_amount(line: Column) -> Column:
        return J.typed(J.member(line, "quantity"), "number") * J.typed(
            J.member(line, "price"), "number"
        )

    order_summaries = records.select(
        *R.ARRIVAL_ORDER_COLUMNS,
        J.equality_key(J.member(record, "order_id")).alias("order_id"),
        R.is_active().alias("active"),
        parse_date(R.field("order_date", "string")).alias("day"),
        J.count_objects(products).alias("n_lines"),
        _array_sum(transform(J.elements(products), compute_line_amount)).alias(
            "revenue"
        ),
    )
    monthly_totals = (
        keep_first(order_summaries, ["order_id"], R.ARRIVAL_ORDER_COLUMNS)
        .groupBy(month_label(col("day")).alias("order_month"), "active")
        .agg(
            count_if(col("n_lines") > 0).alias("n_orders"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("revenue").alias("revenue"),
        )
    )
    monthly_totals = stage(monthly_totals, "monthly-revenue")
    any_active = monthly_totals.agg(bool_or("active")).scalar()
    return monthly_totals.filter(
        (col("active") == any_active) & (col("n_orders") > 0)
    ).drop("active")


def total_mismatches(
    orders: DataFrame, tolerance: float = TOTAL_TOLERANCE
) -> DataFrame:
    """Return booked orders whose total can't be reconciled with their lines, with the reason in ``problem``."""
    amounts = transform("products", lambda line: line["quantity"] * line["price"])
    totals = get_booked_documents(
        orders,
        "order_id",
        "total_amount",
        _array_sum(amounts).alias("line_total"),
        count_non_null_elements("products").cast("bigint").alias("n_lines"),
        count_non_null_elements(amounts).alias("n_priced"),
    )
    problem = (
        when(isnull("total_amount"), "no_total")
        .when(col("n_lines") == 0, "no_lines")
        .when(col("n_priced") < col("n_lines"), "unpriced_line")
        .when(F.abs(col("total_amount") - col("line_total")) > tolerance, "mismatch")
    )
    checked_orders = totals.select(
        "order_id", problem.alias("problem"), "total_amount", "line_total", "n_lines"
    )
    return checked_orders.filter(isnotnull("problem"))


def line_facts(orders: DataFrame, products: DataFrame, persons: DataFrame) -> DataFrame:
    """Enrich booked order lines with the product group, plus the list price and region as of the order date."""
    order_day = parse_date("order_date").alias("order_day")
    booked = stage(
        get_booked_documents(orders, "order_id", "person_id", order_day, "products"),
        "booked-orders",
    )

    addresses = persons.select(
        "person_id", col("snapshot_date").alias("order_day"), "seq", "address.region"
    )
    regions = lookup_as_of(booked, addresses, "person_id", "order_day", tie_break="seq")

    catalog = keep_last(products, ["code"]).withColumnRenamed("code", "product_code")
    price_list = explode_children(catalog, "prices", "product_code").select(
        "product_code",
        parse_date("begin_date").alias("order_day"),
        "position",
        col("price").alias("list_price"),
    )
    sold_products = booked.select(
        "order_day", explode("products.product_code").alias("product_code")
    )
    prices = lookup_as_of(
        sold_products, price_list, "product_code", "order_day", tie_break="position"
    )

    orders_with_region = booked.join(regions, ["person_id", "order_day"], "left")
    lines = explode_children(
        orders_with_region, "products", "order_id", "person_id", "order_day", "region"
    )
    line_exprs = (
        "order_id",
        "position",
        "person_id",
        "order_day",
        "product_code",
        "quantity * price AS amount",
    )
    return (
        lines.join(
            broadcast_if_small(catalog.select("product_code", "group_name")),
            "product_code",
            "left",
        )
        .join(prices, ["product_code", "order_day"], "left")
        .selectExpr(*line_exprs, "group_name", "list_price", "region")
    )


def sales_and_returns(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Aggregate sold and returned quantities and amounts per product and month, using each document's own date."""

    def explode_lines(
        documents: DataFrame, key: str, date_column: str, prefix: str
    ) -> DataFrame:
        line_items = arrays_zip(
            "products.product_code", "products.quantity", "products.price"
        )
        booked = get_booked_documents(
            documents,
            key,
            parse_date(date_column).alias("day"),
            line_items.alias("goods"),
        )
        return booked.select("day", inline("goods")).select(
            "product_code",
            month_label(col("day")).alias("activity_month"),
            col("quantity").alias(f"{prefix}_quantity"),
            (col("quantity") * col("price")).alias(f"{prefix}_amount"),
        )

    sold = explode_lines(orders, "order_id", "order_date", "sold")
    returned = explode_lines(returns, "return_id", "return_date", "returned")
    measures = ("sold_quantity", "returned_quantity", "sold_amount", "returned_amount")
    return (
        sold.unionByName(returned, allowMissingColumns=True)
        .filter(isnotnull("product_code"))
        .groupBy("product_code", "activity_month")
        .agg(*(_sum_or_zero(name).alias(name) for name in measures))
    )


def _to_cents(amount_column: str) -> Column:
    return F.round(col(amount_column) * 100).try_cast("bigint")


def payment_status(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each booked order's total and booked payments in cents, along with its payment status."""
    due = get_booked_documents(
        orders, "order_id", "person_id", _to_cents("total_amount").alias("total_cents")
    )
    paid = (
        get_booked_documents(
            payments, "cashin_id", "order_id", _to_cents("amount").alias("cents")
        )
        .groupBy("order_id")
        .agg(count("cents").alias("n_payments"), F.sum("cents").alias("paid_cents"))
    )
    total_cents = col("total_cents")
    paid_cents = col("paid_cents")
    status = (
        when(isnull(total_cents), "unknown")
        .when(paid_cents == total_cents, "paid")
        .when(paid_cents > total_cents, "overpaid")
        .when(paid_cents <= 0, "unpaid")
        .otherwise("partly_paid")
    )
    return (
        due.join(paid, "order_id", "left")
        .fillna(0, ["n_payments", "paid_cents"])
        .withColumn("status", status)
    )


def visit_conversion(
    visits: DataFrame, orders: DataFrame, days: int = CONVERSION_DAYS
) -> DataFrame:
    """Count distinct visits, customers, and visits followed by an order within ``days`` days, per agent and month.

    A visit's date string and steps are reduced to their :func:`comparison_key` before the shuffle.
    Visits and orders are joined on customer and month. Both sides are pre-aggregated by day to limit skew:
    even the largest customer has only one row of order dates per month, and one row of visits per agent and day.
    """
    content_key = comparison_key(visits, ["visit_date", "steps"]).alias("content")
    daily_visits = (
        visits.filter(isnotnull("agent_code"))
        .select(
            "agent_code",
            "person_id",
            parse_date("visit_date").alias("day"),
            content_key,
        )
        .distinct()
        .groupBy("agent_code", "person_id", "day")
        .agg(count("*").alias("n_visits"))
        .filter(isnotnull("day"))
        .withColumn("month", trunc("day", "month"))
    )
    booked = get_booked_documents(
        orders, "order_id", "person_id", parse_date("order_date").alias("day")
    )
    # An order early in a month may follow a visit in the previous month, so explode it into both months.
    lookback_months = array_distinct(
        array(*(trunc(date_sub("day", lag), "month") for lag in range(days + 1)))
    )
    order_days = (
        booked.withColumn("month", explode(lookback_months))
        .groupBy("person_id", "month")
        .agg(collect_set("day").alias("order_days"))
    )
    is_converted = exists(
        "order_days", lambda order_day: datediff(order_day, "day").between(0, days)
    )
    return (
        daily_visits.join(order_days, ["person_id", "month"], "left")
        .select(
            "agent_code",
            "month",
            "person_id",
            "n_visits",
            is_converted.alias("converted"),
        )
        # The distinct count needs this shuffle anyway. Making it explicit avoids a hash aggregate in the join tasks.
        .repartition("agent_code", "month", "person_id")
        .groupBy("agent_code", "month")
        .agg(
            F.sum("n_visits").alias("n_visits"),
            count_distinct("person_id").alias("n_persons"),
            expr("sum(if(converted, n_visits, 0)) AS n_converted"),
        )
        .select(
            "agent_code",
            month_label(col("month")).alias("visit_month"),
            "n_visits",
            "n_persons",
            "n_converted",
        )
    )
