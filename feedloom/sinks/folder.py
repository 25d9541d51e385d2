"""Sink that writes table families to Parquet folders, replacing each family atomically."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from feedloom.bounded import create_small_df
from feedloom.errors import ResourceUnavailableError
from feedloom.files import PARQUET_OPTIONS, HadoopPath, CommitLog
from feedloom.functions.names import safe_folder_name
from feedloom.session import map_concurrently
from feedloom.sinks.destination import Destination, LoadSummary
from feedloom.sources.catalog import LISTING_SCHEMA, ParquetCatalog

_BLUE_GREEN_SLOTS = ("blue", "green")


class FolderDestination(Destination):
    """A destination that keeps blue/green slots for each family and writes to the inactive one::

        orders/blue/orders/part-....parquet
        orders/blue/order_products/...
        orders/green/...
        orders/loads/00000007.json

    A load is committed by adding an entry to the ``loads`` commit log after its last table is written. A run
    that fails or is interrupted before then has no effect on readers. No data files need to be renamed, so this
    is also atomic on object stores. Concurrent loads of the same family are not supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = HadoopPath(spark, path)

    def check(self) -> None:
        try:
            self.folder.make_folder()
        except (OSError, Py4JError) as error:
            raise ResourceUnavailableError(
                f"can't use the folder {self.folder}"
            ) from error

    def last_load(self, root: str) -> LoadSummary | None:
        return self._read_note(self._family_folder(root))

    def replace(
        self, tables: Mapping[str, DataFrame], full_history: bool = True
    ) -> dict[str, int]:
        family_dir = self._family_folder(next(iter(tables)))
        load_number = self._load_number(family_dir) + 1

        def write_table(name: str) -> int:
            metrics = Observation()
            writer = (
                tables[name]
                .observe(metrics, count("*").alias("n_rows"))
                .write.mode("overwrite")
            )
            writer.options(**PARQUET_OPTIONS).parquet(
                self._table_path(family_dir, load_number, name)
            )
            return metrics.get["n_rows"]

        counts = map_concurrently(self.spark, write_table, tables)
        if not counts[0]:
            return {}
        row_counts = {
            name: n_rows for name, n_rows in zip(tables, counts, strict=True) if n_rows
        }
        CommitLog(family_dir / "loads").add(
            asdict(LoadSummary(row_counts, full_history))
        )
        return row_counts

    def path(self, root: str, name: str) -> str:
        """Return a table's path in the active slot, for tools that read Parquet directly."""
        load = self.last_load(root)
        family_dir = self._family_folder(root)
        if not load or name not in load.rows:
            raise ResourceUnavailableError(f"{family_dir} has no table {name}")
        return self._table_path(family_dir, self._load_number(family_dir), name)

    def table(self, root: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(root, name))

    def catalog(self) -> ParquetCatalog:
        """Return a catalog listing the current tables of all families under the ``public`` schema."""
        if not self.folder.exists():
            raise ResourceUnavailableError(f"there is no folder {self.folder}")
        loads = filter(
            None, (self._read_note(self.folder / name) for name in self.folder.names())
        )
        paths = {
            name: self.path(next(iter(load.rows)), name)
            for load in loads
            for name in load.rows
        }
        entries = [("public", name, "BASE TABLE") for name in paths]
        return ParquetCatalog(
            create_small_df(self.spark, entries, LISTING_SCHEMA), paths
        )

    def _family_folder(self, root: str) -> HadoopPath:
        return self.folder / safe_folder_name(root)

    @staticmethod
    def _read_note(family_dir: HadoopPath) -> LoadSummary | None:
        commit = CommitLog(family_dir / "loads").latest()
        return LoadSummary(**commit) if commit else None

    @staticmethod
    def _load_number(family_dir: HadoopPath) -> int:
        return CommitLog(family_dir / "loads").count()

    @staticmethod
    def _table_path(family_dir: HadoopPath, load_number: int, name: str) -> str:
        return str(
            family_dir
            / _BLUE_GREEN_SLOTS[(load_number - 1) % len(_BLUE_GREEN_SLOTS)]
            / safe_folder_name(name)
        )
