"""Flatten schemaless records of any depth without a shuffle.

The top levels are flattened with ``explode``, which supports code generation. Deeper levels fall back
to an interpreted loop that is about five times slower but has no depth limit.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    exists,
    explode_outer,
    expr,
    flatten,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_from_entries,
    named_struct,
    posexplode_outer,
    reverse,
    size,
    transform,
    when,
)

from feedloom.functions import json_values as J
from feedloom.functions.control import traverse_tree, let

_EXPLODED_OBJECT_LEVELS = 2
_EXPLODED_LEVELS = 5
_EMPTY_STRING_ARRAY = "CAST(array() AS array<string>)"


def explode_cells(records: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Return one row per cell with ``passthrough_cols``, ``column_name``, ``value`` and ``opens_record``.

    A cell is a non-object value identified by its dotted path through nested objects. Arrays are not
    exploded; JSON null produces a cell and ``{}`` does not. ``opens_record`` is true for exactly one row
    per record, so records can be counted in the same pass. To guarantee this, an empty object produces
    a row with a null ``column_name``.
    """
    value = col("value")
    top_level = posexplode_outer(J.members(col("record"))).alias(
        "_at", "column_name", "value"
    )
    df = records.select(*passthrough_cols, "record").select("*", top_level)
    passthrough_names = df.columns[: len(passthrough_cols)]
    df = df.selectExpr(
        *passthrough_names, "column_name", "value", "nvl(_at, 0) = 0 AS opens_record"
    )

    def flatten_level(
        exploded_df: DataFrame, child_name: str, child_value: str
    ) -> DataFrame:
        return exploded_df.selectExpr(
            *passthrough_names,
            f"coalesce(concat(column_name, '.', {child_name}), column_name) AS column_name",
            f"coalesce({child_value}, value) AS value",
            "opens_record AND coalesce(_at, 0) = 0 AS opens_record",
        )

    next_level = posexplode_outer(J.members(value)).alias("_at", "_name", "_value")
    for _ in range(_EXPLODED_OBJECT_LEVELS):
        df = flatten_level(df.select("*", next_level), "_name", "_value")
    df = df.withColumn("rest", when(J.is_object(value), value))
    df = df.withColumn("value", when(isnull("rest"), value))
    df = flatten_level(
        df.select("*", _explode_deep_cells()), "_cell.key", "_cell.value"
    )
    return df.withColumn("column_name", when(isnotnull(value), col("column_name")))


def _child_entries(cell: Column) -> Column:
    return transform(
        map_entries(J.members(cell["value"])),
        lambda child: child.withField("key", concat_ws(".", cell["key"], child["key"])),
    )


def _leaf_cells(entries: Column) -> Column:
    return F.filter(
        traverse_tree(entries, _child_entries), lambda cell: ~J.is_object(cell["value"])
    )


@cache
def _explode_deep_cells() -> Column:
    cells = _leaf_cells(map_entries(J.members(col("rest"))))
    return posexplode_outer(when(isnotnull("rest"), cells)).alias("_at", "_cell")


@cache
def cell_array() -> Column:
    """Return the cells of ``record`` as an array of ``(key, value)`` structs, keeping one row per record."""

    def has_objects(cells: Column) -> Column:
        return exists(cells, lambda cell: J.is_object(cell["value"]))

    def flatten_objects(cells: Column) -> Column:
        return flatten(
            transform(cells, lambda cell: coalesce(_child_entries(cell), array(cell)))
        )

    cells = map_entries(J.members(col("record")))
    for _ in range(_EXPLODED_OBJECT_LEVELS):
        cells = flatten_objects(cells)
    return let(
        cells,
        lambda entries: when(has_objects(entries), _leaf_cells(entries)).otherwise(
            entries
        ),
    )


def scalar_cell_map(without: Collection[str]) -> Column:
    """Return a map of the non-null scalar cells of ``record`` by name. For duplicate names, the last cell is used."""

    def deduplicate_by_name(cells: Column) -> Column:
        def keep_first_occurrences(names: Column) -> Column:
            unique_cells = F.filter(
                cells,
                lambda cell, index: array_position(names, cell["key"]) == index + 1,
            )
            return when(size(array_distinct(names)) == size(names), cells).otherwise(
                unique_cells
            )

        return let(cells["key"], keep_first_occurrences)

    def should_include(cell: Column) -> Column:
        return (
            J.is_not_null(cell["value"])
            & ~J.is_array(cell["value"])
            & ~cell["key"].isin(list(without))
        )

    return map_from_entries(
        F.filter(let(reverse(cell_array()), deduplicate_by_name), should_include)
    )


def explode_non_null_cells(
    records: DataFrame, *passthrough_cols: str | Column
) -> DataFrame:
    """Return one row per non-null cell with ``passthrough_cols``, ``column_name`` and ``value``."""
    return (
        explode_cells(records, *passthrough_cols)
        .filter(J.is_not_null(col("value")))
        .drop("opens_record")
    )


def explode_values(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per value at any depth with ``passthrough_cols``, ``path`` and ``json_type``.

    Objects and arrays also get a row. ``path`` is the array of member names leading to the value, with null
    in place of each array index; it is empty for the record itself. ``json_type`` is null for JSON null.
    """
    df = records.selectExpr(
        *passthrough_cols,
        f"{_EMPTY_STRING_ARRAY} AS path",
        "record AS value",
        "true AS unopened",
    )
    # Prepend a null placeholder so the parent keeps its own row after the explode.
    parent_and_children = array_prepend(_children(col("value")), lit(None))
    next_level = explode_outer(when(col("unopened"), parent_and_children)).alias(
        "_child"
    )
    for _ in range(_EXPLODED_LEVELS):
        df = df.select("*", next_level).selectExpr(
            *passthrough_cols,
            "if(_child IS NULL, path, array_append(path, _child.key)) AS path",
            "coalesce(_child.value, value) AS value",
            "_child IS NOT NULL AS unopened",
        )
    typed_df = df.withColumn("json_type", J.json_type(col("value"))).selectExpr(
        *passthrough_cols,
        "path",
        "json_type",
        "if(unopened AND json_type IN ('object', 'array'), value, NULL) AS rest",
    )
    return typed_df.select("*", _explode_deep_values()).selectExpr(
        *passthrough_cols,
        "coalesce(concat(path, _node.path), path) AS path",
        "if(_node IS NULL, json_type, _node.json_type) AS json_type",
    )


def _children(value: Column) -> Column:
    """Return object members or array elements as ``(key, value)`` structs. Array elements have a null key."""
    array_entries = arrays_zip(expr(_EMPTY_STRING_ARRAY), J.elements(value))
    return coalesce(
        map_entries(J.members(value)),
        array_entries.cast("array<struct<key: string, value: variant>>"),
    )


@cache
def _explode_deep_values() -> Column:
    def build_node(path: Column, value: Column) -> Column:
        return named_struct(lit("path"), path, lit("value"), value)

    def get_child_nodes(parent: Column) -> Column:
        return transform(
            _children(parent["value"]),
            lambda child: build_node(
                array_append(parent["path"], child["key"]), child["value"]
            ),
        )

    nodes = traverse_tree(
        array(build_node(expr(_EMPTY_STRING_ARRAY), col("rest"))), get_child_nodes
    )
    typed_nodes = transform(
        nodes, lambda node: node.withField("json_type", J.json_type(node["value"]))
    )
    return explode_outer(when(isnotnull("rest"), typed_nodes)).alias("_node")
