"""Jobs that write, merge and export tables. Each result is read back from the written output."""

from __future__ import annotations

import hashlib
from datetime import date
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    make_timestamp_ntz,
)

from feedloom.bounded import collect_bounded, create_small_df
from feedloom.functions.dates import parse_timestamp, received_before
from feedloom.functions.names import column
from feedloom.operators.dedup import keep_last
from feedloom.operators.nesting import split_table
from feedloom.operators.records import parse_log_records
from feedloom.operators.tables import count_non_nulls
from feedloom.plans.evolve import EvolvingStore, StoredEntity
from feedloom.plans.export import count_rows, export_catalog
from feedloom.plans.merge import (
    WINDOW,
    CurrentFamily,
    latest_rows,
    refresh_windows,
    with_window,
)
from feedloom.queries import HISTORY, RECENT, output_folder
from feedloom.session import map_concurrently, tasks_for_small_input
from feedloom.sinks import catalog, destination
from feedloom.sinks.database import DatabaseDestination
from feedloom.sinks.folder import FolderDestination
from feedloom.sinks.partitioned import PartitionedTable
from feedloom.sinks.sheets import DATA_ROWS_PER_SHEET, read_sheets, write_sheets
from feedloom.sources.catalog import ParquetCatalog, read_base_table
from feedloom.sources.database import Database
from feedloom.sources.landed import read_table
from feedloom.workspace import stage

# Tables listed in stored_tables whose data is available in the landing zone.
DUMPED_TABLES = (
    "cashin_records",
    "stock_balance_records",
    "return_records",
    "feed_entities",
)

# The index and view that a downstream user creates on the returns tables.
RETURNED_GOODS_DDL = (
    'CREATE INDEX "return_by_id" ON "return" ("return_id")',
    """CREATE VIEW "returned_goods" AS
       SELECT r."return_id", r."seq", r."order_id", r."reason", p."product_code", p."quantity", p."price"
       FROM "return_products" p JOIN "return" r ON r."return_id" = p."return_row_id" """,
)


def dumped_database(spark: SparkSession, data_dir: str) -> ParquetCatalog:
    """Return a Parquet-backed catalog of the database described by ``stored_tables``."""
    paths = {name: f"{data_dir}/{name}.parquet" for name in DUMPED_TABLES}
    return ParquetCatalog(read_table(spark, data_dir, "stored_tables"), paths)


def table_scan(
    spark: SparkSession,
    data_dir: str,
    schema: str | None = None,
    name: str = "stock_balance_records",
) -> DataFrame:
    """Look up a base table in the catalog and read it in full. Names that are not base tables are rejected."""
    return read_base_table(dumped_database(spark, data_dir), schema, name)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact row count of each base table, flagging those that exceed the spreadsheet row limit."""
    return count_rows(spark, dumped_database(spark, data_dir))


def export_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every base table to spreadsheet-sized CSV files and return the manifest."""
    manifest = export_catalog(
        spark,
        dumped_database(spark, data_dir),
        output_folder(spark, output_dir, "export"),
    )
    return manifest.frame(spark).drop("error")


def export_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_file: int = DATA_ROWS_PER_SHEET,
) -> DataFrame:
    """Export the payments to spreadsheet-sized CSV files and read them back."""
    payments = read_table(spark, data_dir, "cashin_records")
    folder = output_folder(spark, output_dir, "export")
    write_sheets(payments, folder, rows_per_file)
    return read_sheets(spark, folder, payments.schema)


def replace_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_on: date = date(2025, 1, 1),
) -> DataFrame:
    """Load the initial payments into a catalog table, then overwrite it with the latest row per payment."""
    location = output_folder(spark, output_dir, "catalog")
    database_name = f"feedloom_{hashlib.sha256(location.encode()).hexdigest()[:32]}"
    database = catalog.CatalogDestination(spark, database_name, location)
    database.check()
    payments = read_table(spark, data_dir, "cashin_records")
    initial_df = payments.filter(received_before(first_load_on)).select(
        "seq", "cashin_id", "amount", "payment_type"
    )
    database.replace_table(initial_df, "cashin")
    latest_df = keep_last(
        payments.select("seq", "cashin_id", "order_id", "amount", "posted", "note"),
        ["cashin_id"],
    )
    return database.replace_table(latest_df, "cashin")


def load_family(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all orders as a table family, run an empty load, and return the stored row and foreign key counts."""
    store = FolderDestination(spark, output_folder(spark, output_dir, "order-family"))
    orders = read_table(spark, data_dir, "order_records")
    family = split_table(orders, "order")
    destination.load_family(family, store)
    destination.load_family({name: df.limit(0) for name, df in family.items()}, store)

    def profile_foreign_key(name: str, df: DataFrame) -> DataFrame:
        foreign_key = next(
            (col_name for col_name in df.columns if col_name.endswith("_row_id")), None
        )
        fk_counts = (
            [count_distinct(foreign_key), count_if(isnull(foreign_key))]
            if foreign_key
            else [lit(0), lit(0)]
        )
        return df.agg(lit(name), count("*"), lit(foreign_key), *fk_counts)

    schema = "table_name string, n_rows bigint, link_column string, n_parents bigint, n_unlinked bigint"
    counts = (
        profile_foreign_key(name, df) for name, df in store.family("orders").items()
    )
    return reduce(DataFrame.union, counts, create_small_df(spark, [], schema))


def load_returns(returns: DataFrame, store: destination.Destination) -> DataFrame:
    """Overwrite the returns and return lines tables with the latest version of each return, and read both back.

    Returns one row per stored return, with its line count and total quantity.
    """
    store.check()
    latest_df = keep_last(returns, ["return_id"]).withColumn(
        "return_date", parse_timestamp("return_date")
    )
    family = split_table(stage(latest_df, "returns"), "return")
    written = destination.load_family(family, store)
    headers, lines = (
        store.table("return", name) if name in written else family[name].limit(0)
        for name in family
    )

    totals = lines.groupBy("return_row_id").agg(
        count("*").alias("n_products"), F.sum("quantity").alias("quantity")
    )
    return (
        headers.join(totals, expr("return_id <=> return_row_id"), "left")
        .fillna(0, ["n_products", "quantity"])
        .select(
            "return_id",
            "order_id",
            "state",
            "reason",
            "return_date",
            "n_products",
            "quantity",
        )
    )


def reload_under_views(
    spark: SparkSession, data_dir: str, first_load_on: date = RECENT.begin
) -> DataFrame:
    """Load the initial returns into a SQL database, create a view on them, reload all returns, and read the view.

    Uses the database configured in the environment, falling back to an in-process database.
    """
    database = Database.configured_or_in_process(spark)
    returns = read_table(spark, data_dir, "return_records")
    store = DatabaseDestination(database, keep_empty=True)
    store.check()

    def load_latest(df: DataFrame) -> None:
        destination.load_family(
            split_table(stage(keep_last(df, ["return_id"]), "returns"), "return"), store
        )

    load_latest(returns.filter(received_before(first_load_on)))
    if "returned_goods" not in database.views_on("return"):
        database.execute(RETURNED_GOODS_DDL)
    load_latest(returns)
    return database.read(None, "returned_goods")


def evolve_stored_families(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the record log into tables in yearly batches with schema evolution, and profile every column.

    ``since_year`` is the first year in which the column has a value. Counts are taken from the final tables.
    """
    store = EvolvingStore(spark, output_folder(spark, output_dir, "evolving"))
    log_df = read_table(spark, data_dir, "feed_records")
    n_partitions = (
        tasks_for_small_input(log_df) or spark.sparkContext.defaultParallelism
    )
    years = log_df.select(F.year("received_at")).distinct()
    for (year,) in sorted(collect_bounded(years, "years")):
        begin, end = (
            make_timestamp_ntz(*map(lit, (y, 1, 1, 0, 0, 0))) for y in (year, year + 1)
        )
        batch = log_df.filter(
            (F.col("received_at") >= begin) & (F.col("received_at") < end)
        )
        # Repartition before parsing, since a year's records may be concentrated in a few input splits.
        store.merge(parse_log_records(batch.repartition(n_partitions, "seq")), year)

    def profile_columns(entity: StoredEntity, name: str) -> list[tuple]:
        columns = entity.tables[name]
        stored_df = (
            store.table(entity, name)
            .read()
            .select(*(column(spec.stored_name) for spec in columns.values()))
        )
        counts = collect_bounded(count_non_nulls(stored_df.toDF(*columns)), "columns")
        return [
            (
                entity.name,
                name,
                col,
                columns[col].since_batch,
                columns[col].stored_type,
                *n,
            )
            for col, *n in counts
        ]

    tables = [(entity, name) for entity in store.entities() for name in entity.tables]
    profile_rows = chain.from_iterable(
        map_concurrently(spark, lambda table: profile_columns(*table), tables)
    )
    schema = (
        "entity string, table_name string, column_name string, since_year int, stored_type string, "
        "n_rows bigint, n_filled bigint"
    )
    return create_small_df(spark, profile_rows, schema)


def current_orders(spark: SparkSession, path: str, orders: DataFrame) -> CurrentFamily:
    """Return the store for the ``orders`` and ``order_products`` tables at ``path``, using the input's schema."""
    return CurrentFamily(
        spark, path, orders.schema, entity="order", key="order_id", array="products"
    )


def upsert_order_family(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_from: date = RECENT.begin,
) -> DataFrame:
    """Load orders received before ``batch_from``, upsert later ones, and label each as inserted, updated or kept."""
    orders = read_table(spark, data_dir, "order_records")
    store = current_orders(
        spark, output_folder(spark, output_dir, "current-orders"), orders
    )
    store.create(
        stage(
            latest_rows(orders.filter(received_before(batch_from)), "order_id"),
            "history",
        )
    )

    batch = latest_rows(orders.filter(~received_before(batch_from)), "order_id")
    existing_keys = store.parents.read().select(
        "order_id", lit("updated").alias("origin")
    )
    batch = stage(
        batch.join(existing_keys, "order_id", "left").fillna("inserted", "origin"),
        "batch",
    )
    store.merge(batch.select(*orders.columns))

    line_counts = (
        store.children.read()
        .groupBy(F.col(store.link).alias("order_id"))
        .agg(count("*").alias("n_products"))
    )
    return (
        store.parents.read()
        .select("order_id", "seq", "total_amount")
        .join(batch.select("order_id", "origin"), "order_id", "left")
        .join(line_counts, "order_id", "left")
        .fillna({"origin": "kept", "n_products": 0})
    )


def refresh_touched_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_from: date = RECENT.begin,
) -> DataFrame:
    """Load the initial payments partitioned by window, upsert later ones, and return metrics for every window."""
    payments = with_window(
        read_table(spark, data_dir, "cashin_records"), "cashin_date", HISTORY
    )
    table = PartitionedTable(
        spark, output_folder(spark, output_dir, "payments"), payments.schema, WINDOW
    )
    table.create(latest_rows(payments.filter(received_before(batch_from)), "cashin_id"))

    batch = stage(
        latest_rows(payments.filter(~received_before(batch_from)), "cashin_id"), "batch"
    )
    refresh_metrics = refresh_windows(table, batch, "cashin_id")
    amounts = table.read().groupBy(WINDOW).agg(F.sum("amount").alias("amount"))
    return (
        refresh_metrics.join(amounts, WINDOW, "left")
        .fillna(0, "amount")
        .select(
            WINDOW, "n_before", "n_removed", "n_added", "n_after", "amount", "rewritten"
        )
    )
