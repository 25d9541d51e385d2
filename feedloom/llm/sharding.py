"""Deterministic shuffling of a corpus into shards balanced by row count, using only Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from feedloom.errors import ConfigurationError
from feedloom.llm.feistel import permute_number
from feedloom.llm.frames import unique_column_name, with_row_number


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    seed: int = 0,
    order: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Add a ``row_number`` based on ``order``, and the ``shard`` and ``slot`` derived from it.

    A Feistel permutation maps each row number to a position in the shuffled corpus, and positions are assigned
    to shards round-robin. Shard sizes therefore differ by at most one row, and slots are contiguous from 0. Shard
    and slot are computed from the row number, the row count and the seed, without sorting within a shard.

    Text content doesn't affect the assignment. Null keys sort first. Rows that tie in ``order`` each get their
    own slot, in an undefined order.
    """
    if n_shards < 1:
        raise ConfigurationError("there must be at least one shard")
    numbered = with_row_number(rows, "row_number", order)
    position_col = unique_column_name(numbered, "position")
    shuffled = numbered.withColumn(
        position_col, permute_number(col("row_number"), numbered.count(), seed)
    )
    assignment_cols = {
        "shard": expr(f"int({position_col} % {n_shards})"),
        "slot": expr(f"{position_col} div {n_shards}"),
    }
    return shuffled.withColumns(assignment_cols).drop(position_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to a new ``shard=N`` Parquet partition, sorted by slot.

    Each task writes one range of slots, so a shard can be much larger than a single task could handle.
    """
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(path)
