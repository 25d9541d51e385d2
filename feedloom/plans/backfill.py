"""Backfill the failed windows of a full run from later retries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)

from feedloom.sinks.tables import write_table
from feedloom.sources.feeds import FULL, RETRY, filter_run_responses
from feedloom.sources.registry import Entity
from feedloom.sources.responses import explode_records, has_failed, scan_responses

_REQUEST_COLUMNS = ("entity", "filial_id", "date_begin", "date_end")


def find_gaps(responses: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Return one row per failed response of the full run, with the outcome of its retries.

    ``repaired_by`` is the earliest successful retry, even if empty, and ``n_records`` is that retry's
    record count. ``status`` is ``repaired``, ``still_failed`` or ``not_retried``.
    """
    failed = (
        scan_responses(filter_run_responses(responses, entities, FULL))
        .filter(has_failed())
        .drop("n_records")
    )
    successful_retry_id = when(~has_failed(), col("response_id"))
    retry_stats = (
        scan_responses(filter_run_responses(responses, entities, RETRY))
        .groupBy("entity", "retry_of")
        .agg(
            count("*").alias("n_retries"),
            F.min(successful_retry_id).alias("repaired_by"),
            min_by("n_records", successful_retry_id).alias("n_records"),
        )
    )
    gaps = failed.join(
        retry_stats.withColumnRenamed("retry_of", "response_id"),
        ["entity", "response_id"],
        "left",
    )
    status = (
        when(isnotnull("repaired_by"), "repaired")
        .when(isnotnull("n_retries"), "still_failed")
        .otherwise("not_retried")
    )
    return gaps.select(
        "response_id",
        *_REQUEST_COLUMNS,
        coalesce("n_retries", lit(0)).alias("n_retries"),
        "repaired_by",
        coalesce("n_records", lit(0)).alias("n_records"),
        status.alias("status"),
    )


def get_pending_requests(gaps: DataFrame) -> DataFrame:
    """Return the requests that still need fetching, with the ``retry_of`` value to set on their responses."""
    return gaps.filter(isnull("repaired_by")).select(
        *_REQUEST_COLUMNS, col("response_id").alias("retry_of")
    )


def backfill(responses: DataFrame, entities: Sequence[Entity], path: str) -> DataFrame:
    """Write three tables under ``path``, overwriting existing ones, and return ``gaps``.

    * ``gaps``: see :func:`find_gaps`.
    * ``recovered``: the records of each gap's earliest successful retry. They inherit the failed
      response's ``seq``, which preserves the run's arrival order.
    * ``to_fetch``: see :func:`get_pending_requests`.
    """
    gaps = write_table(find_gaps(responses, entities), f"{path}/gaps")

    retries = filter_run_responses(responses, entities, RETRY).select(
        "response_id", "status", "error", "body"
    )
    gap_lookup = gaps.select(
        col("repaired_by").alias("response_id"),
        col("response_id").alias("gap"),
        *_REQUEST_COLUMNS,
    )
    records = explode_records(scan_responses(retries.join(gap_lookup, "response_id")))
    recovered = records.select(
        *_REQUEST_COLUMNS, "response_id", col("gap").alias("seq"), "position", "record"
    )
    write_table(recovered, f"{path}/recovered")
    write_table(get_pending_requests(gaps), f"{path}/to_fetch")
    return gaps
