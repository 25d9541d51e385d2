"""Cleaning operators for typed tables. They work on any schema and treat column names literally."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    inline,
    isnan,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from feedloom.functions import json_values as J
from feedloom.functions.dates import parse_timestamp
from feedloom.functions.names import (
    column,
    deduplicate_names,
    check_name_collisions,
    stored_name,
)
from feedloom.operators.dedup import keep_last
from feedloom.operators.ordinals import distributed_limit
from feedloom.rules import DEFAULT_RULES, Rules, detect_key

log = logging.getLogger(__name__)

_KEEP_NULL_FIELDS = {"ignoreNullFields": "false"}


def _select(df: DataFrame, columns: Sequence[tuple[str, Column]]) -> DataFrame:
    return df.select(*(col for _, col in columns)).toDF(*(name for name, _ in columns))


def _with_positional_names(df: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Return ``df`` renamed by position, and its columns. Avoids ambiguous names such as ``Van`` and ``van``."""
    positional_names = [f"_{index}" for index in range(len(df.columns))]
    return df.toDF(*positional_names), list(map(F.col, positional_names))


def _disambiguate_field_names(data_type: DataType) -> DataType:
    """Recursively add numeric suffixes to struct field names that Spark would treat as duplicates."""
    if isinstance(data_type, ArrayType):
        return ArrayType(
            _disambiguate_field_names(data_type.elementType), data_type.containsNull
        )
    if not isinstance(data_type, StructType):
        return data_type
    fields = zip(deduplicate_names(data_type.names), data_type, strict=True)
    return StructType(
        [
            StructField(name, _disambiguate_field_names(f.dataType), f.nullable)
            for name, f in fields
        ]
    )


def with_unique_column_names(df: DataFrame) -> DataFrame:
    """Add numeric suffixes to column and nested field names that collide case-insensitively."""
    positional_df, cols = _with_positional_names(df)
    fields = zip(cols, _disambiguate_field_names(df.schema), strict=True)
    return _select(
        positional_df, [(field.name, col.cast(field.dataType)) for col, field in fields]
    )


def flatten_structs(df: DataFrame, separator: str = ".") -> DataFrame:
    """Recursively flatten structs into leaf columns named by their paths. Arrays are left unchanged."""

    def iter_leaves(
        name: str, col: Column, data_type: DataType
    ) -> Iterator[tuple[str, Column]]:
        if not isinstance(data_type, StructType):
            yield name, col
            return
        for child, unique_name in zip(
            data_type, deduplicate_names(data_type.names), strict=True
        ):
            yield from iter_leaves(
                f"{name}{separator}{child.name}",
                col.getField(unique_name),
                child.dataType,
            )

    positional_df, cols = _with_positional_names(df)
    flat_columns = []
    for field, col in zip(df.schema, cols, strict=True):
        renamed_type = _disambiguate_field_names(field.dataType)
        is_ambiguous = (
            isinstance(renamed_type, StructType)
            and renamed_type.simpleString() != field.dataType.simpleString()
        )
        flat_columns += iter_leaves(
            field.name, col.cast(renamed_type) if is_ambiguous else col, field.dataType
        )
    return _select(positional_df, flat_columns)


def array_columns(df: DataFrame) -> list[StructField]:
    return [field for field in df.schema if isinstance(field.dataType, ArrayType)]


def drop_arrays(df: DataFrame) -> DataFrame:
    """Drop a parent table's array columns, which are stored as child tables."""
    return df.drop(*(field.name for field in array_columns(df)))


def objects_to_json(df: DataFrame, arrays_too: bool = False) -> DataFrame:
    """Serialize struct, map and VARIANT columns to strings, for sinks that don't support nested types.

    Objects become compact JSON that preserves null fields and non-ASCII characters. A scalar in a
    VARIANT column becomes an unquoted string.
    """
    nested_types = (
        (StructType, MapType, ArrayType) if arrays_too else (StructType, MapType)
    )

    def serialize_column(field: StructField, col: Column) -> Column:
        if isinstance(field.dataType, VariantType):
            return J.get_path(col, (), "string")
        return (
            to_json(col, _KEEP_NULL_FIELDS)
            if isinstance(field.dataType, nested_types)
            else col
        )

    positional_df, cols = _with_positional_names(df)
    return positional_df.select(*map(serialize_column, df.schema, cols)).toDF(
        *df.columns
    )


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize column names for storage. Raises ``NameCollisionError`` if two normalize to the same name."""
    normalized_names = [stored_name(name) for name in df.columns]
    check_name_collisions(df.columns, normalized_names, "columns")
    return df.toDF(*normalized_names)


def is_active(state_column: str = "state", rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the state column exactly matches an active state. Never null."""
    return isnotnull(column(state_column)) & column(state_column).cast("string").isin(
        *rules.active_states
    )


def filter_active(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep only active rows, or return the table unchanged if it has none."""
    if rules.state_column not in df.columns:
        return df
    active_df = df.filter(is_active(rules.state_column, rules))
    return df if active_df.isEmpty() else active_df


def count_nulls(df: DataFrame) -> tuple[int, dict[str, int]]:
    """Return the row count and per-column null counts from a single aggregation. NaN counts as null."""

    def is_missing(field: StructField) -> Column:
        col = column(field.name)
        if isinstance(field.dataType, VariantType):
            return ~J.is_not_null(col)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            return isnull(col) | isnan(col)
        return isnull(col)

    n_rows, *null_counts = df.agg(
        count("*"), *(count_if(is_missing(field)) for field in df.schema)
    ).first()
    return n_rows, dict(zip(df.columns, null_counts, strict=True))


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with ``column_name``, the total ``n_rows`` and the non-null count ``n_filled``."""
    positional_df, cols = _with_positional_names(df)
    counts = [
        struct(lit(name), count("*"), count(col)) for name, col in zip(df.columns, cols)
    ]
    counts_array = array(*counts).cast(
        "array<struct<column_name: string, n_rows: bigint, n_filled: bigint>>"
    )
    return positional_df.agg(counts_array.alias("counts"), count("*")).select(
        inline("counts")
    )


def drop_sparse_columns(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop and log columns that are almost entirely null. An empty table keeps all its columns."""
    n_rows, null_counts = count_nulls(df)
    sparse_columns = [
        name
        for name, n_null in null_counts.items()
        if n_rows and rules.is_sparse(n_null, n_rows)
    ]
    for name in sparse_columns:
        log.info(
            "dropped column %r: %.1f%% null", name, 100 * null_counts[name] / n_rows
        )
    return df.drop(*sparse_columns)


def dedup_last(
    df: DataFrame,
    table: str,
    order: Sequence[str] = ("seq",),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Keep the last row per detected key. A table without a key is returned unchanged."""
    key = detect_key(rules.root_last_keys, table, df.columns)
    return keep_last(df, [key], order) if key else df


def coerce_dates(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parse string columns with date-like names as timestamps. Unparseable values become null."""
    string_cols = (
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    )
    return df.withColumns(
        {
            name: parse_timestamp(column(name))
            for name in string_cols
            if rules.is_date_column(name)
        }
    )


def union_batches(batches: Sequence[DataFrame]) -> DataFrame:
    """Union batches with differing schemas by column name, filling missing columns with null."""
    combined, *rest = batches
    for batch in rest:
        combined = combined.unionByName(batch, allowMissingColumns=True)
    return combined


def cap_rows(df: DataFrame, limit: int, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Keep the first ``limit`` rows by ``order``, adding the original count ``n_total`` and a ``truncated`` flag."""
    n_total = df.count()
    if n_total > limit:
        log.warning(
            "keeping the first %d of %d rows; the rest is cut off", limit, n_total
        )
        df = distributed_limit(df, limit, order)
    return df.withColumns(
        {"n_total": lit(n_total).cast("bigint"), "truncated": lit(n_total > limit)}
    )
