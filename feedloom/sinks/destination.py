"""Storage-agnostic interface for overwriting a table family (a root table and its child tables)."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from feedloom.functions.names import (
    deduplicate_names,
    check_name_collisions,
    stored_name,
    stored_root_name,
)
from feedloom.operators.tables import normalize_columns

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadSummary:
    """Load metadata for a family: row counts per table, root first, and whether it covers the full history."""

    rows: dict[str, int]
    full_history: bool = True


class Destination(ABC):
    """Base class for table family sinks. A family is identified by the stored name of its root table."""

    @abstractmethod
    def check(self) -> None:
        """Raise ``ResourceUnavailableError`` if the destination can't be used."""

    @abstractmethod
    def last_load(self, root: str) -> LoadSummary | None:
        """Return the summary of the family's latest load, or None if it was never loaded."""

    @abstractmethod
    def replace(
        self, tables: Mapping[str, DataFrame], full_history: bool = True
    ) -> dict[str, int]:
        """Overwrite a family's schemas and data with ``tables``, root first, and return the row counts written.

        Empty tables are skipped, and an empty root makes the load a no-op. Child tables from the previous
        load that are missing from this one are cleared, since their foreign keys would reference the wrong rows.
        """

    @abstractmethod
    def table(self, root: str, name: str) -> DataFrame:
        """Read one stored table of a family."""

    def family(self, root: str) -> dict[str, DataFrame]:
        """Read all stored tables of a family, root first."""
        load = self.last_load(root)
        return {name: self.table(root, name) for name in (load.rows if load else ())}


def with_stored_names(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Normalize a family's table and column names for storage. Raise ``NameCollisionError`` if any collide."""
    root, *children = tables
    names = [stored_root_name(root), *map(stored_name, children)]
    check_name_collisions(list(tables), names, "tables")
    return dict(zip(names, map(normalize_columns, tables.values()), strict=True))


def with_distinct_names(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Like :func:`with_stored_names`, but resolve collisions by numbering the later names and logging a warning."""

    def resolve_collisions(
        source_names: Sequence[str], normalized_names: Sequence[str]
    ) -> list[str]:
        unique_names = deduplicate_names(normalized_names)
        for name, normalized_name, unique_name in zip(
            source_names, normalized_names, unique_names, strict=True
        ):
            if unique_name != normalized_name:
                log.warning(
                    "%r is stored as %r, because %r is taken",
                    name,
                    unique_name,
                    normalized_name,
                )
        return unique_names

    root, *children = tables
    names = resolve_collisions(
        list(tables), [stored_root_name(root), *map(stored_name, children)]
    )
    renamed = (
        df.toDF(*resolve_collisions(df.columns, list(map(stored_name, df.columns))))
        for df in tables.values()
    )
    return dict(zip(names, renamed, strict=True))


def load_family(
    tables: Mapping[str, DataFrame], destination: Destination
) -> dict[str, int]:
    """Write a root table and its children under normalized names and return the row count per table."""
    row_counts = destination.replace(with_stored_names(tables))
    log.info(
        "%s: %s", next(iter(tables)), row_counts or "no rows, so the stored tables stay"
    )
    return row_counts
