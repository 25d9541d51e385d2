"""Convert table families to one fixed-schema, long-form DataFrame to compare or inspect tables of any schema.

Each table is exploded, numbered and staged once. Its typed and long forms both scan the staged data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    inline,
    lit,
    map_keys,
    regexp_substr,
    size,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    NumericType,
    StructType,
    TimestampNTZType,
    VariantType,
)

from feedloom.bounded import create_empty_df
from feedloom.functions import json_values as J
from feedloom.functions.names import (
    overflow_map_column,
    foreign_key_column,
    ordinal_column,
)
from feedloom.operators.cells import scalar_cell_map
from feedloom.operators.family import Family, NumberedTable
from feedloom.operators.layout import Field, TableLayout
from feedloom.session import map_concurrently
from feedloom.workspace import Scratch

_VALUE_TYPES = {
    "text_value": "string",
    "number_value": "double",
    "time_value": "timestamp_ntz",
}
_CELL_SCHEMA = (
    "table_name string, row_no bigint, column_name string, "
    "text_value string, number_value double, time_value timestamp_ntz"
)
_LINK_SCHEMA = "entity string, table_name string, row_uid bigint, depth int, link_key string, link_value string, n_cells int"


@dataclass(frozen=True)
class LongForm:
    """The long-form ``rows`` and each family's typed tables, as returned by :meth:`Family.tables`."""

    rows: DataFrame
    families: list[dict[str, DataFrame]]


def build_cell_long_form(
    spark: SparkSession, families: Sequence[Family], scratch: Scratch
) -> LongForm:
    """Unpivot all tables to one row per non-null cell, with each value in the column matching its JSON type."""

    def unpivot_columns(table: NumberedTable) -> DataFrame:
        layout = table.layout
        column_map = table.columns | table.extras
        schema = table.rows.schema
        foreign_keys = [foreign_key_column(layout.parent.name)] if layout.parent else []
        names = dict.fromkeys(
            [*(field.name for field in layout.flat_fields), *foreign_keys]
        )
        if not names:
            return _union_all(spark, [], _CELL_SCHEMA)
        cells = (
            _cell_struct(name, col(column_map[name]), schema[column_map[name]].dataType)
            for name in names
        )
        return table.rows.select(lit(layout.name), "row_no", inline(array(*cells)))

    def explode_overflow_map(table: NumberedTable) -> DataFrame:
        name = table.layout.name
        entries = table.rows.select(
            "row_no", explode(table.columns[overflow_map_column(name)])
        )
        cell = _cell_struct(col("key"), col("value"), VariantType())
        return entries.select(lit(name), "row_no", inline(array(cell)))

    table_specs = [(family, layout) for family in families for layout in family.layouts]
    staged_tables = _stage_tables(spark, table_specs, _cells_lost_by_typing, scratch)
    overflow_dfs = [
        explode_overflow_map(table)
        for table in staged_tables.values()
        if table.layout.is_folded
    ]
    cells = _union_all(
        spark,
        [*map(unpivot_columns, staged_tables.values()), *overflow_dfs],
        _CELL_SCHEMA,
    )
    return LongForm(
        cells.dropna("all", subset=list(_VALUE_TYPES)),
        _typed_tables(families, staged_tables),
    )


def build_link_long_form(
    spark: SparkSession, families: Sequence[Family], scratch: Scratch
) -> LongForm:
    """Summarise every child table row by its row number, foreign key as text and non-null scalar cell count.

    Only string and whole-number keys are converted to text; other keys produce a null ``link_value``.
    """

    def select_links(family: Family, table: NumberedTable) -> DataFrame:
        child, key = table.layout, table.layout.parent.key
        names = (family.root.name, child.name)
        link_metadata = (child.depth, key.name if key else None)
        return table.rows.select(
            *map(lit, names), "row_no", *map(lit, link_metadata), *table.extras.values()
        )

    table_specs = [(family, child) for family in families for child in family.children]
    staged_tables = _stage_tables(spark, table_specs, _link_summary, scratch)
    links = _union_all(
        spark,
        [select_links(family, staged_tables[child]) for family, child in table_specs],
        _LINK_SCHEMA,
    )
    return LongForm(links, _typed_tables(families, staged_tables))


def _stage_tables(
    spark: SparkSession,
    table_specs: list[tuple[Family, TableLayout]],
    get_extra_cols: Callable[[TableLayout], dict[str, Column]],
    scratch: Scratch,
) -> dict[TableLayout, NumberedTable]:
    for family in dict(table_specs):
        family.require_distinct_names()
    tables = (
        family.numbered(layout, get_extra_cols(layout))
        for family, layout in table_specs
    )
    return {
        table.layout: table
        for table in map_concurrently(
            spark, lambda table: table.stored(scratch), tables
        )
    }


def _typed_tables(
    families: Sequence[Family], staged_tables: dict[TableLayout, NumberedTable]
) -> list[dict[str, DataFrame]]:
    return [
        {
            layout.name: (staged_tables.get(layout) or family.numbered(layout)).typed()
            for layout in family.layouts
        }
        for family in families
    ]


def _union_all(spark: SparkSession, dfs: list[DataFrame], schema: str) -> DataFrame:
    return reduce(
        DataFrame.union, dfs, create_empty_df(spark, StructType.fromDDL(schema))
    )


def _cells_lost_by_typing(layout: TableLayout) -> dict[str, Column]:
    """Return the cells that the typed table does not preserve: mixed-type, converted or overwritten by a row number."""
    record, parent = col("record"), layout.parent
    ordinal_cols = {ordinal_column(table.name) for table in (layout, parent) if table}
    lost_cells = {
        field.name: field.read(record)
        for field in layout.flat_fields
        if field.name in ordinal_cols
    }
    lost_cells |= {
        field.name: field.raw(record)
        for field in layout.flat_fields
        if field.mixes_kinds
    }
    if parent:
        key = parent.key
        foreign_key = foreign_key_column(parent.name)
        lost_cells.pop(foreign_key, None)
        if key and (key.mixes_kinds or key.is_date or key.declared):
            lost_cells[foreign_key] = col("link")
    return lost_cells


def _cell_struct(name: str | Column, value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, VariantType):
        kind = J.json_kind(value)
        exprs = {
            "text_value": when(
                kind.isin("string", "boolean"), J.get_path(value, (), "string")
            ),
            "number_value": when(kind == "number", J.get_path(value, (), "double")),
        }
    elif isinstance(data_type, TimestampNTZType):
        exprs = {"time_value": value}
    else:
        exprs = {
            (
                "number_value" if isinstance(data_type, NumericType) else "text_value"
            ): value
        }
    values = (
        exprs.get(col_name, lit(None)).cast(col_type).alias(col_name)
        for col_name, col_type in _VALUE_TYPES.items()
    )
    return struct(lit(name).alias("column_name"), *values)


def _link_summary(child: TableLayout) -> dict[str, Column]:
    values = array(*(field.raw(col("record")) for field in child.fields.values())).cast(
        "array<variant>"
    )
    scalars = F.filter(
        values,
        lambda value: J.is_not_null(value) & ~J.is_array(value) & ~J.is_object(value),
    )
    n_cells = size(scalars)
    if child.is_folded:
        n_cells += coalesce(
            array_size(map_keys(scalar_cell_map(without=child.fields))), lit(0)
        )
    return {"link_value": _link_text(child.parent.key), "n_cells": n_cells}


def _link_text(key: Field | None) -> Column:
    foreign_key = col("link")
    if not key:
        return foreign_key.cast("string")
    json_type = J.json_type(foreign_key)
    text = when(
        json_type.isin("string", "integer"), J.get_path(foreign_key, (), "string")
    )
    if "number" not in key.types:
        return text
    return text.when(
        json_type == "number",
        regexp_substr(J.canonical_json(foreign_key), lit(r"\A-?\d+\z")),
    )
