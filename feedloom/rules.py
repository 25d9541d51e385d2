"""Configuration for how an entity is keyed, cleaned and split into tables."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column

# Key candidates in priority order. "{table}" is a placeholder for the entity or table name.
DEDUP_FIRST_KEYS = ("{table}_id", "order_id", "deal_id", "id", "code")
DEDUP_LAST_KEYS = ("{table}_id", "id")
LINK_KEYS = ("{table}_id", "id", "code")

# The states that mark a record as active.
ACTIVE_STATES = ("A", "a")

DECLARABLE_TYPES = ("string", "integer", "number", "boolean")


@dataclass(frozen=True)
class Rules:
    """Cleaning rules for an entity. The defaults infer everything from names, so feeds need no configuration.

    Attributes:
        key: The entity's key. Overrides all three candidate lists for the root table.
        first_keys: Key candidates for deduplicating replayed records, looked up in the entity's first record.
        last_keys: Key candidates for keeping the latest row, looked up in the entity's columns.
        link_keys: Join key candidates for linking child tables to the root. Falls back to the row number.
        child_link_keys: Join key candidates for linking nested child tables to their parents.
        state_column: The column that indicates whether a record is active, or None to disable state filtering.
        active_states: The values of ``state_column`` that mark a record as active.
        sparse_percent: Root columns with at least this percentage of nulls are dropped.
        date_marker: Root string columns whose name contains this substring are parsed as timestamps.
        date_columns: The columns to parse as timestamps. Overrides inference from ``date_marker``.
        declared: Pairs of a path, such as ``customer.id`` or ``steps[].kind``, and its JSON type.
            Values of any other type are treated as null.
        keep_scalar_arrays: Store scalar array elements as child rows with a ``value`` column.
    """

    key: str | None = None
    first_keys: tuple[str, ...] = DEDUP_FIRST_KEYS
    last_keys: tuple[str, ...] = DEDUP_LAST_KEYS
    link_keys: tuple[str, ...] = LINK_KEYS
    child_link_keys: tuple[str, ...] = LINK_KEYS
    state_column: str | None = "state"
    active_states: tuple[str, ...] = ACTIVE_STATES
    sparse_percent: float = 99
    date_marker: str = "date"
    date_columns: tuple[str, ...] | None = None
    declared: tuple[tuple[str, str], ...] = ()
    keep_scalar_arrays: bool = False

    def __post_init__(self) -> None:
        for path, json_type in self.declared:
            if json_type not in DECLARABLE_TYPES:
                raise ValueError(
                    f"{path!r} is declared as {json_type!r}; use one of {DECLARABLE_TYPES}"
                )

    @classmethod
    def from_settings(cls, settings: Mapping[str, object]) -> Rules:
        """Build rules from parsed JSON, where ``declared`` maps paths to types."""

        def freeze(value: object) -> object:
            if isinstance(value, dict):
                return tuple(value.items())
            return tuple(value) if isinstance(value, list) else value

        return cls(**{name: freeze(value) for name, value in settings.items()})

    def first_key(
        self, entity: str, first_record_fields: Collection[str]
    ) -> str | None:
        """Return the key for deduplicating replayed records, given the fields of the entity's first record."""
        return self.key or detect_key(self.first_keys, entity, first_record_fields)

    @property
    def root_last_keys(self) -> tuple[str, ...]:
        return (self.key,) if self.key else self.last_keys

    def link_keys_at(self, depth: int) -> tuple[str, ...]:
        """Return the join key candidates for a parent table nested ``depth`` arrays below the root."""
        if depth > 0:
            return self.child_link_keys
        return (self.key,) if self.key else self.link_keys

    def accepts(self, path: str, json_type: str | None) -> bool:
        """Return whether a value of this type is treated as non-null at ``path``. Integers are valid numbers."""
        expected = dict(self.declared).get(path, json_type)
        return json_type is not None and (
            expected == json_type or (expected, json_type) == ("number", "integer")
        )

    def is_sparse(self, n_null: int | Column, n_rows: int | Column) -> bool | Column:
        """Return whether a column is sparse enough to drop. Compares counts to avoid rounding at the threshold."""
        return n_null * 100 >= n_rows * self.sparse_percent

    def is_date_column(self, name: str) -> bool:
        if self.date_columns is not None:
            return name in self.date_columns
        return self.date_marker.lower() in name.lower()


DEFAULT_RULES = Rules()


def detect_key(
    candidates: Iterable[str], table: str, columns: Collection[str]
) -> str | None:
    """Return the first candidate found in ``columns``. Matching is exact and case-sensitive."""
    names = (candidate.replace("{table}", table) for candidate in candidates)
    return next((name for name in names if name in columns), None)
