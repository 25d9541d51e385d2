"""Normalise the array columns of a typed table into child tables, and nest them back into the parent."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from feedloom.functions.names import (
    child_table_name,
    column,
    foreign_key_column,
    ordinal_column,
    check_name_collisions,
)
from feedloom.operators.ordinals import (
    RANGE_COLUMN,
    global_row_number,
    count_rows_per_range,
    with_order_range,
)
from feedloom.operators.tables import array_columns, drop_arrays, flatten_structs
from feedloom.rules import DEFAULT_RULES, Rules, detect_key


def count_non_null_elements(array: Column | str) -> Column:
    """Count the non-null elements of an array, returning 0 for a null array."""
    return coalesce(array_size(array_compact(array)), lit(0))


def explode_children(
    df: DataFrame,
    array: str,
    *passthrough_cols: str | Column,
    position: str = "position",
) -> DataFrame:
    """Return one row per non-null array element with ``passthrough_cols``, the element's position and its fields.

    Null elements leave gaps in the positions. Non-struct elements are returned in a ``value`` column.
    A passthrough column takes precedence over a field with the same name.
    """
    exploded_df = df.select(
        *passthrough_cols, posexplode(column(array)).alias(position, "_element")
    )
    existing_cols = exploded_df.columns[:-1]
    element_type = exploded_df.schema["_element"].dataType
    element = col("_element")
    if isinstance(element_type, StructType):
        fields = [
            element.getField(name).alias(name)
            for name in element_type.names
            if name not in existing_cols
        ]
    else:
        fields = [element.alias("value")]
    return exploded_df.filter(isnotnull(element)).select(
        *map(column, existing_cols), *fields
    )


def split_table(
    df: DataFrame,
    name: str,
    order: Sequence[str] = ("seq",),
    rules: Rules = DEFAULT_RULES,
    check_keys: bool = False,
) -> dict[str, DataFrame]:
    """Split ``df`` into a flat root table and one flat child table per struct array at any depth, parents first.

    Each child is named ``{parent}_{column}`` and has its own row number. Its ``{parent}_row_id`` column holds the
    parent's key, or its row number if there is no key. The root gets a row number only if its children need it.

    Use ``check_keys`` to validate inferred keys with a distinct count per parent table. If a key has null or
    duplicate values, the children also get the parent's row number column, under the same name.
    """
    tables = list(
        _split(with_order_range(df, order[0]), name, list(order), 0, rules, check_keys)
    )
    names = [table_name for table_name, _ in tables]
    check_name_collisions(names, names, "arrays")
    return dict(tables)


def _split(
    df: DataFrame,
    name: str,
    order: list[str],
    depth: int,
    rules: Rules,
    check_keys: bool,
) -> Iterator[tuple[str, DataFrame]]:
    flat_df = flatten_structs(df)
    key = detect_key(rules.link_keys_at(depth), name, flat_df.columns)
    arrays = [
        field.name
        for field in array_columns(flat_df)
        if _needs_child_table(field.dataType.elementType, rules)
    ]
    needs_surrogate_key = bool(arrays) and (
        not key or (check_keys and not _is_unique_key(flat_df, key))
    )
    numbered_df = flat_df
    if depth or needs_surrogate_key:
        numbered_df = flat_df.withColumn(
            ordinal_column(name),
            global_row_number(order, count_rows_per_range(flat_df)),
        )
    yield name, drop_arrays(numbered_df).drop(RANGE_COLUMN, *(order if depth else ()))

    child_order = [f"_order_{index}" for index in range(len(order) + 1)]
    order_cols = [
        column(old_name).alias(new_name)
        for old_name, new_name in zip(order, child_order, strict=False)
    ]
    foreign_keys = [column(key or ordinal_column(name)).alias(foreign_key_column(name))]
    if key and needs_surrogate_key:
        foreign_keys.append(column(ordinal_column(name)))
    parent_df = numbered_df if needs_surrogate_key else flat_df
    for array in arrays:
        child_df = explode_children(
            parent_df,
            array,
            RANGE_COLUMN,
            *order_cols,
            *foreign_keys,
            position=child_order[-1],
        )
        yield from _split(
            child_df,
            child_table_name(name, array),
            child_order,
            depth + 1,
            rules,
            check_keys,
        )


def _is_unique_key(df: DataFrame, key: str) -> bool:
    return df.agg(count_distinct(column(key)) == count("*")).first()[0]


def _needs_child_table(element_type: DataType, rules: Rules) -> bool:
    if isinstance(element_type, StructType):
        return True
    return rules.keep_scalar_arrays and not isinstance(element_type, ArrayType)


def nest_children(
    parent_df: DataFrame, parent_name: str, key: str, child_df: DataFrame, array: str
) -> DataFrame:
    """Reverse one split by collecting each parent's child rows into an array, in their original order.

    ``key`` is the parent's join key. It must be unique so that no array grows beyond its original
    size. Parents without children get an empty array.
    """
    foreign_key = foreign_key_column(parent_name)
    ordinal_col = ordinal_column(child_table_name(parent_name, array))
    child_struct = struct(
        *(
            column(name)
            for name in child_df.columns
            if name not in (foreign_key, ordinal_col)
        )
    )
    child_array = collect_list(
        struct(column(ordinal_col).alias("number"), child_struct.alias("child"))
    )
    nested_df = child_df.groupBy(column(foreign_key).alias(key)).agg(
        sort_array(child_array)["child"].alias(array)
    )
    return parent_df.join(nested_df, key, "left").withColumn(
        array, coalesce(column(array), F.array())
    )
