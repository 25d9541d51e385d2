"""Write standalone Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedloom.files import PARQUET_OPTIONS
from feedloom.functions.names import column


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").options(**PARQUET_OPTIONS).partitionBy(
        *partition_by
    ).parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*map(column, df.columns)) if partition_by else stored_df
