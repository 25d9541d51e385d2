"""Size-checked collect and broadcast helpers. All collects and broadcasts go through this module."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, NumericType, StructType

from feedloom.errors import SizeLimitError
from feedloom.functions.names import column
from feedloom.workspace import Scratch

METADATA_ROWS = 100_000
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 32 * 2**20


def collect_bounded(
    df: DataFrame, description: str, limit: int = METADATA_ROWS
) -> list[Row]:
    """Collect metadata such as a registry, schema or listing. Above ``limit`` rows, raise instead of truncating."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise SizeLimitError(f"more than {limit:,} {description}")
    return rows


def collect_bounded_by_entity(
    df: DataFrame, description: str, limit: int = METADATA_ROWS
) -> dict[str, list[Row] | SizeLimitError]:
    """Collect metadata rows grouped by ``entity``. An entity that exceeds ``limit`` maps to an error instead."""
    rows, oversized_entities = df.take(limit + 1), []
    if len(rows) > limit:
        counts = collect_bounded(df.groupBy("entity").count(), "entities")
        oversized_entities = [entity for entity, n_rows in counts if n_rows > limit]
        rows = collect_bounded(
            df.where(~col("entity").isin(oversized_entities)),
            description,
            limit * len(counts),
        )
    by_entity = defaultdict(
        list,
        {
            entity: SizeLimitError(f"more than {limit:,} {description}")
            for entity in oversized_entities
        },
    )
    for row in rows:
        by_entity[row.entity].append(row)
    return dict(sorted(by_entity.items()))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Materialize an aggregate that will be joined back to its source table, and broadcast it if small.

    Broadcasting avoids shuffling the large side on a low-cardinality join key such as the entity.
    A larger aggregate falls back to a shuffle join, where Spark splits skewed partitions.
    """
    return stage_and_broadcast_if_small(df, Scratch(df.sparkSession), limit)


def stage_and_broadcast_if_small(
    df: DataFrame, scratch: Scratch, limit: int = BROADCAST_ROWS
) -> DataFrame:
    """Stage one side of a join, and broadcast it if the size observed during the write is within the limits."""
    metrics = Observation()
    observed_df = df.observe(
        metrics, count("*").alias("rows"), F.sum(_estimate_row_bytes(df)).alias("bytes")
    )
    staged_df = scratch.stage(observed_df, "lookup")
    is_small = (
        metrics.get["rows"] <= limit and (metrics.get["bytes"] or 0) <= BROADCAST_BYTES
    )
    return broadcast(staged_df) if is_small else staged_df


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate row size as 8 bytes per column plus the string length of each non-numeric, non-boolean value."""
    variable_width_cols = (
        field.name
        for field in df.schema
        if not isinstance(field.dataType, NumericType | BooleanType)
    )
    lengths = (
        coalesce(octet_length(column(name).cast("string")), lit(0))
        for name in variable_width_cols
    )
    return sum(lengths, lit(8 * len(df.columns)).cast("bigint"))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local settings or report rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any query plan."""
    nulls = (lit(None).cast(field.dataType) for field in schema)
    return spark.range(1).where("false").select(*nulls).toDF(*schema.names)
