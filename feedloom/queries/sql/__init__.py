"""Reference DuckDB SQL for the built-in jobs, written against views named after the landed tables.

The statements favor readability over scalability. They may use the macros below and the views in
``views/``; :func:`load_statement` expands both. The tests compare each job's output with its reference SQL.
"""

from __future__ import annotations

import re
from importlib.resources import files

MACROS = {
    # Parse a day-first or ISO date string as a timestamp; null for anything else.
    "date_text": r"""CASE
        WHEN regexp_full_match(ARGUMENT, '\d{1,2}\.\d{1,2}\.\d{4}( \d{1,2}:\d{2}(:\d{2})?)?')
            AND NOT contains(ARGUMENT, '.0000')
        THEN try_strptime(ARGUMENT, ['%d.%m.%Y', '%d.%m.%Y %H:%M', '%d.%m.%Y %H:%M:%S'])
        WHEN regexp_full_match(ARGUMENT, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
            AND NOT starts_with(ARGUMENT, '0000')
        THEN try_strptime(ARGUMENT, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S'])
    END""",
    # Return the type name of a JSON value; null for null.
    "kind_of": """CASE json_type(ARGUMENT)
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number'
    END""",
    # Extract a JSON value if it has the named type; otherwise null.
    "as_string": "CASE WHEN json_type(ARGUMENT) = 'VARCHAR' THEN (ARGUMENT) ->> '$' END",
    "as_integer": "CASE WHEN json_type(ARGUMENT) LIKE '%BIGINT' THEN try_cast((ARGUMENT) ->> '$' AS BIGINT) END",
    "as_number": "CASE WHEN json_type(ARGUMENT) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (ARGUMENT)::DOUBLE END",
    # List the object elements of a JSON array; empty for any other value.
    "objects_in": "[e FOR e IN coalesce(json_extract(ARGUMENT, '$[*]'), []) IF json_type(e) = 'OBJECT']",
}

# In dependency order: each view may reference those before it.
VIEWS = ("scanned_responses", "response_records", "logged_records", "logged_cells")


def _read_resource(*path: str) -> str:
    return files().joinpath(*path).read_text(encoding="utf-8")


def names() -> list[str]:
    """Return the sorted names of the jobs that have reference SQL."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files().iterdir()
        if file.name.endswith(".sql")
    )


def expand_sql(sql: str) -> str:
    """Inline referenced views as CTEs and expand macros to produce a single self-contained statement."""
    for view in reversed(VIEWS):
        if view in sql:
            sql = f"WITH {view} AS MATERIALIZED (\n{_read_resource('views', f'{view}.sql')})\nSELECT * FROM (\n{sql})\n"
    macro_pattern = rf"\b({'|'.join(MACROS)})\(([^()]+)\)"
    return re.sub(
        macro_pattern, lambda match: MACROS[match[1]].replace("ARGUMENT", match[2]), sql
    )


def load_statement(name: str) -> str:
    """Load and expand the reference SQL for the named job."""
    return expand_sql(_read_resource(f"{name}.sql"))
