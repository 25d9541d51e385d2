"""The registry of entities and their request settings."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from feedloom.bounded import collect_bounded
from feedloom.errors import ConfigurationError
from feedloom.rules import DEFAULT_RULES, Rules

MAX_ENTITIES = 10_000


@dataclass(frozen=True)
class Entity:
    """A feed definition. Dated entities are requested by date window; all others as full snapshots."""

    name: str
    dated: bool
    endpoint: str = ""
    rules: Rules = DEFAULT_RULES


def read_registry(registry_df: DataFrame) -> list[Entity]:
    """Load entities from the ``entity``, ``dated`` and ``endpoint`` columns, ordered by ``entity_no``."""
    rows = collect_bounded(registry_df, "entities in the registry", MAX_ENTITIES)
    rows.sort(key=lambda row: (row.entity_no, row.entity))
    return [Entity(row.entity, row.dated, row.endpoint) for row in rows]


def parse_registry(text: str) -> list[Entity]:
    """Parse entities from a JSON array of objects, each with the fields of :class:`Entity`."""
    try:
        entities = [
            Entity(**{**entry, "rules": Rules.from_settings(entry.get("rules", {}))})
            for entry in json.loads(text)
        ]
    except (AttributeError, TypeError, ValueError) as error:
        raise ConfigurationError(f"can't read the registry: {error}") from error
    if len({entity.name for entity in entities}) < len(entities):
        raise ConfigurationError("the registry lists an entity twice")
    return entities


def is_entity_in(entities: Iterable[Entity]) -> Column:
    """Return whether a row's ``entity`` is in ``entities``, as a predicate that can be pushed down to the scan."""
    return col("entity").isin([entity.name for entity in entities])


def dated(entities: Iterable[Entity]) -> list[Entity]:
    return [entity for entity in entities if entity.dated]


def snapshot_entities(entities: Iterable[Entity]) -> list[Entity]:
    return [entity for entity in entities if not entity.dated]
