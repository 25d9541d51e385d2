"""A backend-agnostic interface for listing and reading database tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedloom.bounded import collect_bounded, create_small_df
from feedloom.errors import ResourceUnavailableError
from feedloom.functions.names import quoted

LISTING_SCHEMA = "table_schema string, table_name string, table_type string"

# Schemas that hold database metadata.
SYSTEM_SCHEMAS = ("pg_catalog", "information_schema")


class Catalog(Protocol):
    def listing(self) -> DataFrame:
        """Return ``table_schema``, ``table_name`` and ``table_type`` for every catalog entry."""

    def read(self, schema: str, table_name: str) -> DataFrame:
        """Read an entire table. Raises if the table can't be read."""

    def count(self, schema: str, table_name: str) -> int:
        """Return the table's exact row count."""
        return self.read(schema, table_name).count()

    def default_schema(self) -> str:
        """Return the schema used for unqualified table names."""
        return "public"


def base_tables(catalog: Catalog) -> list[tuple[str, str]]:
    """Return sorted ``(schema, name)`` pairs for all user tables, excluding views and system schemas."""
    tables_df = catalog.listing().filter(
        (col("table_type") == "BASE TABLE") & ~col("table_schema").isin(*SYSTEM_SCHEMAS)
    )
    return sorted(
        map(
            tuple,
            collect_bounded(
                tables_df.select("table_schema", "table_name"), "base tables"
            ),
        )
    )


def read_base_table(catalog: Catalog, schema: str | None, table_name: str) -> DataFrame:
    """Look up a base table in the catalog and read it. Raises for views, system tables and unlisted names.

    If ``schema`` is None, search the default schema first, then the others in name order.
    """
    schemas = [
        table_schema
        for table_schema, name in base_tables(catalog)
        if name == table_name
    ]
    if schema is None and schemas:
        schema = (
            catalog.default_schema()
            if catalog.default_schema() in schemas
            else schemas[0]
        )
    if schema not in schemas:
        hint = (
            f"; there is {' and '.join(f'{candidate}.{table_name}' for candidate in schemas)}"
            if schemas
            else ""
        )
        raise ResourceUnavailableError(
            f"{table_name} isn't a base table of {schema or 'the database'}{hint}"
        )
    return catalog.read(schema, table_name)


@dataclass(frozen=True)
class ParquetCatalog(Catalog):
    """A catalog backed by a database dump: a table listing and a mapping from table name to Parquet path."""

    entries: DataFrame
    paths: Mapping[str, str]

    def listing(self) -> DataFrame:
        return self.entries

    def read(self, schema: str, table_name: str) -> DataFrame:
        if table_name not in self.paths:
            raise ResourceUnavailableError(
                f"{schema}.{table_name} is listed but has no data"
            )
        return self.entries.sparkSession.read.parquet(self.paths[table_name])


@dataclass(frozen=True)
class SparkCatalog(Catalog):
    """The Spark session's current catalog, with its databases exposed as schemas."""

    spark: SparkSession

    def listing(self) -> DataFrame:
        entries = [
            (
                database.name,
                table.name,
                "VIEW" if table.tableType == "VIEW" else "BASE TABLE",
            )
            for database in self.spark.catalog.listDatabases()
            for table in self.spark.catalog.listTables(quoted(database.name))
            if not table.isTemporary
        ]
        return create_small_df(self.spark, entries, LISTING_SCHEMA)

    def read(self, schema: str, table_name: str) -> DataFrame:
        return self.spark.table(f"{quoted(schema)}.{quoted(table_name)}")
