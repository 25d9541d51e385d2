"""Sink that writes table families as Parquet tables in the Spark catalog."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import asdict

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from feedloom.bounded import create_empty_df
from feedloom.errors import ResourceUnavailableError
from feedloom.functions.names import safe_folder_name, quoted
from feedloom.sinks.destination import Destination, LoadSummary
from feedloom.workspace import Scratch

_LOAD_PROPERTY = "feedloom.load"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def replace_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Overwrite a catalog table's schema and data, creating it if needed, and return the stored table.

    With a ``path``, files left by an earlier session are also overwritten, even if no longer in the catalog.
    """
    df.write.format("parquet").mode("overwrite").options(
        **({"path": path} if path else {})
    ).saveAsTable(name)
    return df.sparkSession.table(name)


class CatalogDestination(Destination):
    """A destination backed by a Spark catalog database, created at ``location`` if it doesn't exist.

    All tables of a family are fully staged before any is overwritten. The catalog is not transactional,
    so a run interrupted while writing the staged tables must be rerun. Stale child tables are truncated
    rather than dropped so that dependent views keep working.
    """

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.database = database
        self.location = location

    def qualified(self, name: str) -> str:
        return f"{quoted(self.database)}.{quoted(name)}"

    def replace_table(self, df: DataFrame, name: str) -> DataFrame:
        """Overwrite a table in this database and return the stored table."""
        return replace_table(
            df,
            self.qualified(name),
            self.location and f"{self.location}/{safe_folder_name(name)}",
        )

    def check(self) -> None:
        location_clause = (
            f" LOCATION {_sql_string_literal(self.location)}" if self.location else ""
        )
        try:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)}{location_clause}"
            )
        except (Py4JError, PySparkException) as error:
            raise ResourceUnavailableError(
                f"can't use the catalog database {self.database}"
            ) from error

    def last_load(self, root: str) -> LoadSummary | None:
        if not self.spark.catalog.tableExists(self.qualified(root)):
            return None
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(root)}")
        prop = properties.filter(properties.key == _LOAD_PROPERTY).first()
        return (
            LoadSummary(**json.loads(prop.value))
            if prop
            else LoadSummary({root: self.table(root, root).count()})
        )

    def replace(
        self, tables: Mapping[str, DataFrame], full_history: bool = True
    ) -> dict[str, int]:
        root = next(iter(tables))
        previous_load = self.last_load(root)
        with Scratch(self.spark) as scratch:
            staged = {name: scratch.stage(df, "table") for name, df in tables.items()}
            row_counts = {
                name: n_rows for name, df in staged.items() if (n_rows := df.count())
            }
            if root not in row_counts:
                return {}
            if invalid_names := [
                name for name in row_counts if not re.fullmatch(r"\w+", name, re.ASCII)
            ]:
                raise ValueError(
                    f"the catalog takes only letters, digits and underscores, not {invalid_names}"
                )
            for name in row_counts:
                self.replace_table(staged[name], name)

        for name in (
            previous_load.rows.keys() - row_counts.keys() if previous_load else ()
        ):
            if self.spark.catalog.tableExists(self.qualified(name)):
                self.replace_table(
                    create_empty_df(self.spark, self.table(root, name).schema), name
                )
        summary_literal = _sql_string_literal(
            json.dumps(asdict(LoadSummary(row_counts, full_history)))
        )
        self.spark.sql(
            f"ALTER TABLE {self.qualified(root)} SET TBLPROPERTIES ('{_LOAD_PROPERTY}' = {summary_literal})"
        )
        return row_counts

    def table(self, root: str, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))
