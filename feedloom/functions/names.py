"""Naming conventions for source and stored tables and columns."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import count
from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql.functions import array, col, collate, lit, lower, replace, translate

from feedloom.errors import NameCollisionError

# Root table names that match these SQL keywords are pluralized when stored.
RESERVED_ROOTS = ("order", "group", "user")
# Characters replaced with an underscore in stored names.
SEPARATORS = " -."

_UNDERSCORES = "_" * len(SEPARATORS)
_MAX_FOLDER_NAME_LENGTH = 255


def stored_name(name: str) -> str:
    """Normalize a name by lowercasing it and replacing spaces, hyphens and dots with underscores."""
    return name.lower().translate(str.maketrans(SEPARATORS, _UNDERSCORES))


def stored_name_of(name: Column) -> Column:
    """Normalize a column of names like :func:`stored_name`. The UNICODE collation ignores the JVM's locale."""
    lowercased = collate(lower(collate(name, "UNICODE")), "UTF8_BINARY")
    return translate(lowercased, SEPARATORS, _UNDERSCORES).cast("string")


def stored_root_name(entity: str) -> str:
    name = stored_name(entity)
    return f"{name}s" if name in RESERVED_ROOTS else name


def check_name_collisions(
    names: Sequence[str], stored_names: Sequence[str], description: str
) -> None:
    """Raise ``NameCollisionError`` listing any ``names`` that map to the same stored name."""
    sources_by_target = defaultdict(list)
    for name, target in zip(names, stored_names, strict=True):
        sources_by_target[target].append(name)
    collisions = [
        f"{group} as {target!r}"
        for target, group in sources_by_target.items()
        if len(group) > 1
    ]
    if collisions:
        raise NameCollisionError(
            f"{description} would be stored under one name: {'; '.join(collisions)}"
        )


def deduplicate_names(names: Iterable[str], reserved: Iterable[str] = ()) -> list[str]:
    """Append ``_2``, ``_3`` and so on to duplicate or reserved names, comparing case-insensitively."""
    names = list(names)
    used = {name.lower() for name in reserved}
    input_names = {name.lower() for name in names}
    result = []
    for name in names:
        if name.lower() in used:
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in used | input_names
            )
        used.add(name.lower())
        result.append(name)
    return result


def child_table_name(parent: str, column: str) -> str:
    return f"{parent}_{column}"


def foreign_key_column(parent: str) -> str:
    """Return the name of the child table's foreign key column that references ``parent``."""
    return f"{parent}_row_id"


def ordinal_column(table: str) -> str:
    """Return the name of the column that numbers a table's rows from 0 in arrival order."""
    return f"__{table}_row_uid__"


def overflow_map_column(table: str) -> str:
    """Return the name of the map column used when a table has too many fields to store as separate columns."""
    return f"__{table}_cells__"


def source_columns(names: Sequence[str], is_child: bool) -> list[str]:
    """Return a synced table's columns without the trailing ordinal columns or a child table's foreign key."""
    columns = list(names)
    while columns and re.fullmatch(ordinal_column(".*"), columns[-1], re.DOTALL):
        columns.pop()
    return columns[:-1] if is_child else columns


def key_candidates(candidates: Iterable[str], table: Column) -> Column:
    """Return an array of candidate key names with the ``{table}`` placeholder substituted."""
    names = [
        replace(lit(c), lit("{table}"), table) if "{table}" in c else lit(c)
        for c in candidates
    ]
    return array(*names).cast("array<string>")


def quoted(name: str) -> str:
    """Quote a Spark identifier so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def safe_folder_name(name: str) -> str:
    """Escape a data-derived name as one path segment, preventing path traversal, nesting and globbing.

    A name that is empty or too long for the file system gets a hash suffix to keep it unique.
    """
    escaped = re.sub(
        r"[^\w -]", lambda match: quote(match[0], safe="").replace(".", "%2E"), name
    )
    if 0 < len(escaped.encode()) <= _MAX_FOLDER_NAME_LENGTH:
        return escaped
    return f"{escaped[:32]}%-{hashlib.sha256(name.encode()).hexdigest()}"
