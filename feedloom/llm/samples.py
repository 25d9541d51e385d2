"""Bounded, deterministic sampling of labelled texts for classifier training."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from feedloom.functions.names import column
from feedloom.workspace import Scratch


def get_valid_labels(
    labels: DataFrame, label_col: str, documents: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``label_col`` as a boolean ``label``, dropping nulls, duplicates and unknown documents."""
    non_null_labels = labels.select(
        "doc_id", column(label_col).cast("boolean").alias("label")
    ).dropna()
    return non_null_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    ).distinct()


def sample_by_hash(labels: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample the ``max_rows`` rows with the lowest ``doc_id`` hash.

    A prefilter keeps about twice that many rows, so the final task doesn't receive ``max_rows`` from every partition.
    """
    id_hash = xxhash64("doc_id")
    fraction = (2 * max_rows + 100) / max(labels.count(), 1)
    return (
        labels.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, *labels.columns)
        .limit(max_rows)
    )


def join_texts(sampled_labels: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the ``text`` and ``label`` of the sampled documents, with a pseudo-random sort key ``turn``.

    The sample is bounded in size, so it is broadcast to avoid shuffling the texts.
    """
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return texts.select(
        xxhash64("text", "doc_id", "label").alias("turn"), "text", "label"
    )


def collect_texts(sample: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Collect untruncated texts in ``turn`` order, up to both limits. Sizes are checked before fetching any text."""
    size = coalesce(octet_length("text"), lit(0))
    with Scratch(sample.sparkSession) as scratch:
        staged = scratch.stage(sample.filter(size <= max_bytes), "sample")
        sizes = (
            staged.select("turn", size.alias("size"))
            .orderBy("turn")
            .limit(max_rows)
            .toArrow()
        )
        n_within_limit = int(
            np.searchsorted(np.cumsum(sizes["size"].to_numpy()), max_bytes, "right")
        )
        max_sort_key = (
            sizes["turn"][n_within_limit - 1].as_py() if n_within_limit else None
        )
        return (
            staged.filter(col("turn") <= max_sort_key)
            .dropDuplicates(["turn"])
            .toArrow()
            .sort_by("turn")
        )
