"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftright,
)

from feedloom.workspace import stage

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Number of low bits in which monotonically_increasing_id() stores the row index within a partition.
_ROW_INDEX_BITS = 33


def word_count(text: Column) -> Column:
    """Return the number of words, or 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of that name."""
    tmp_col = unique_column_name(df, "fields")
    tmp_df = df.withColumn(tmp_col, struct)
    return tmp_df.withColumns(
        {name: col(tmp_col)[name] for name in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def with_row_number(
    df: DataFrame, output_col: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add consecutive zero-based row numbers, ordered by sort keys of any type. Ties get adjacent numbers.

    Rows are range-partitioned, sorted and staged with their index in the partition, so that losing an executor
    can't change the numbering. Only the row counts, one per shuffle partition, are moved to a single partition.
    """
    id_col, partition_col, offset_col = (
        unique_column_name(df, base_name) for base_name in ("place", "part", "start")
    )
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = stage(
        sorted_df.withColumn(id_col, monotonically_increasing_id()), "sorted"
    )
    indexed = indexed.withColumn(partition_col, shiftright(id_col, _ROW_INDEX_BITS))
    partition_offset = F.sum("count").over(Window.orderBy(partition_col)) - col("count")
    offsets = (
        indexed.groupBy(partition_col)
        .count()
        .select(partition_col, partition_offset.alias(offset_col))
    )
    row_number = col(offset_col) + col(id_col) % 2**_ROW_INDEX_BITS
    return (
        indexed.join(broadcast(offsets), partition_col)
        .withColumn(output_col, row_number)
        .drop(id_col, partition_col, offset_col)
    )
