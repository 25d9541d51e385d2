"""Exact top-k inner product search, using histogram-based selection instead of sorting.

Each pass scores every candidate partition against a broadcast block of queries, and tasks emit only score counts.
The aggregated histogram identifies the bin containing a query's k-th score; later passes subdivide that bin until
it is a single value. If too many candidates tie at that score, their id range is narrowed the same way. The final
pass then emits only the top k candidates per query, regardless of how many duplicate vectors there are.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, floor, forall, row_number, transform, when

from feedloom.bounded import create_small_df
from feedloom.errors import ConfigurationError, SizeLimitError
from feedloom.llm.frames import with_row_number
from feedloom.workspace import Scratch

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"

_BINS = 512
_QUERIES_PER_TILE = 256
_CANDIDATES_PER_TILE = 2_048
_COMPONENTS_PER_BLOCK = 2**22
_MAX_SCORE = 2**62
_MAX_EXACT_DOUBLE = 2**53
_INT64 = np.iinfo(np.int64)


def quantize(vector: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector or a component is null or not finite."""
    components = vector.cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(components, lambda x: floor(x * scale)))


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, queries_per_block: int = 8_192
) -> DataFrame:
    """Return the top ``k`` candidates per query by inner product, ranked from 1 with ties broken by smallest id.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. The result has
    :data:`RESULT_SCHEMA`. Candidates with the query's own id are excluded; if fewer than ``k`` remain, all are
    returned. Rows with a null id, vector or component are dropped, and shorter vectors are zero-padded.
    Duplicate candidates are ranked once per row; queries are deduplicated by id, keeping the smallest vector.

    Candidates are never shuffled. Queries are broadcast in blocks of at most ``queries_per_block`` and 32 MB.
    """
    if k < 1:
        raise ConfigurationError("k must be at least 1")
    spark = candidates.sparkSession
    output_path = Scratch(spark).path("top-k")
    with Scratch(spark) as scratch:
        valid_candidates = scratch.stage(
            _filter_valid_vectors(candidates), "candidates"
        )
        unique_queries = (
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )
        unique_queries = with_row_number(unique_queries, "number", ["vec_id"])
        bounds = _compute_search_bounds(unique_queries, valid_candidates)
        if bounds is None:
            return create_small_df(spark, [], RESULT_SCHEMA)

        block_size = max(
            1, min(queries_per_block, _COMPONENTS_PER_BLOCK // bounds.n_components)
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        for start in range(0, bounds.n_queries, block_size):
            block = unique_queries.filter(
                F.col("number").between(start, start + block_size - 1)
            ).toArrow()
            matrix = bounds.matrix(block["vector"].combine_chunks())
            broadcast_block = spark.sparkContext.broadcast(
                (block["vec_id"].to_numpy(), matrix)
            )
            ranked = _top_k_for_block(
                valid_candidates, broadcast_block, bounds, k
            ).withColumn("rank", row_number().over(rank_window))
            ranked.filter(F.col("rank") <= k).write.mode("append").parquet(output_path)
            broadcast_block.destroy()
    return spark.read.schema(RESULT_SCHEMA).parquet(output_path)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    return typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


@dataclass(frozen=True)
class _SearchBounds:
    """Size, score and id bounds of a search. By the Cauchy-Schwarz inequality, ``abs(score) <= reach``."""

    n_queries: int
    n_components: int
    reach: int
    lowest_id: int
    highest_id: int

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        """Stack the vectors as zero-padded rows, using doubles when exact because they multiply much faster."""
        dense = np.zeros(
            (len(vectors), self.n_components),
            float if self.reach < _MAX_EXACT_DOUBLE else np.int64,
        )
        dense[
            np.arange(self.n_components) < vectors.value_lengths().to_numpy()[:, None]
        ] = vectors.flatten()
        return dense


def _compute_search_bounds(
    queries: DataFrame, candidates: DataFrame
) -> _SearchBounds | None:
    norm_expr = (
        "max(sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))) AS norm"
    )
    agg_exprs = (
        "count(*) AS n",
        "max(size(vector)) AS length",
        norm_expr,
        "min(vec_id) AS low",
        "max(vec_id) AS high",
    )
    query_stats, candidate_stats = (
        df.selectExpr(*agg_exprs).first() for df in (queries, candidates)
    )
    if not query_stats.n or not candidate_stats.n:
        return None
    score_bound = math.ceil(query_stats.norm * candidate_stats.norm * (1 + 1e-9))
    if score_bound > _MAX_SCORE:
        raise SizeLimitError("the inner products of these vectors may not fit 64 bits")
    return _SearchBounds(
        query_stats.n,
        max(query_stats.length, candidate_stats.length, 1),
        score_bound,
        candidate_stats.low,
        candidate_stats.high,
    )


@dataclass(frozen=True)
class _ScoreTile:
    """A tile of the query-by-candidate score matrix. ``rows`` holds the query indices within the block."""

    rows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    eligible: np.ndarray


def _iter_score_tiles(
    batches: Iterator[pa.RecordBatch],
    block: Broadcast,
    bounds: _SearchBounds,
    rows: np.ndarray,
) -> Iterator[_ScoreTile]:
    query_ids, queries = block.value
    chunk_size = max(
        1, min(_CANDIDATES_PER_TILE, _COMPONENTS_PER_BLOCK // bounds.n_components)
    )
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            ids = chunk["vec_id"].to_numpy()
            candidates = bounds.matrix(chunk["vector"])
            for tile_rows in np.split(
                rows, range(_QUERIES_PER_TILE, len(rows), _QUERIES_PER_TILE)
            ):
                yield _ScoreTile(
                    tile_rows,
                    ids,
                    (queries[tile_rows] @ candidates.T).astype(np.int64),
                    query_ids[tile_rows, None] != ids,
                )


@dataclass
class _KeyRanges:
    """Per-query key ranges, each containing ``n_inside`` candidates of which the top ``n_wanted`` are selected."""

    low: np.ndarray
    high: np.ndarray
    n_wanted: np.ndarray
    n_inside: np.ndarray

    def bin_widths(self) -> np.ndarray:
        return (self.high - self.low).view(np.uint64) // _BINS + 1

    def histograms(
        self, rows: np.ndarray, keys: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Count the keys selected by ``mask`` in each bin of each row's range. Bin 0 holds the highest keys."""
        low = self.low[rows, None]
        high = self.high[rows, None]
        bins = ((high - keys).view(np.uint64) // self.bin_widths()[rows, None]).view(
            np.int64
        )
        flat_bins = (bins + _BINS * np.arange(len(rows))[:, None])[
            mask & (keys >= low) & (keys <= high)
        ]
        return np.bincount(flat_bins, minlength=len(rows) * _BINS).reshape(-1, _BINS)

    def narrow(self, rows: np.ndarray, histograms: np.ndarray) -> None:
        """Narrow each range to the bin containing its lowest selected key."""
        for row, counts, width in zip(
            rows, histograms, self.bin_widths()[rows].tolist(), strict=True
        ):
            cumulative = np.cumsum(counts)
            n_wanted = min(self.n_wanted[row], cumulative[-1])
            cutoff_bin = int(np.searchsorted(cumulative, n_wanted))
            high = int(self.high[row]) - cutoff_bin * width
            self.low[row], self.high[row] = (
                max(int(self.low[row]), high - width + 1),
                high,
            )
            self.n_wanted[row], self.n_inside[row] = (
                n_wanted - cumulative[cutoff_bin] + counts[cutoff_bin],
                counts[cutoff_bin],
            )


def _init_key_ranges(
    low: int, high: int, n_wanted: np.ndarray, n_inside: np.ndarray
) -> _KeyRanges:
    return _KeyRanges(
        np.full(len(n_wanted), low),
        np.full(len(n_wanted), high),
        n_wanted.copy(),
        n_inside.copy(),
    )


def _top_k_for_block(
    candidates: DataFrame, block: Broadcast, bounds: _SearchBounds, k: int
) -> DataFrame:
    """Return ``(query_id, vec_id, score)`` for the top ``k`` candidates of each query in a block."""
    n_queries = len(block.value[0])

    def refine_ranges(
        ranges: _KeyRanges, rows: np.ndarray, key_fn: Callable[[_ScoreTile], tuple]
    ) -> None:
        def count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((n_queries, _BINS), np.int64)
            for tile in _iter_score_tiles(batches, block, bounds, rows):
                counts[tile.rows] += ranges.histograms(tile.rows, *key_fn(tile))
            # Prune bins that can't contain the cutoff because this task alone has enough candidates in higher bins.
            row, bin_ = np.nonzero(
                (counts > 0)
                & (counts.cumsum(axis=1) - counts < ranges.n_wanted[:, None])
            )
            yield pa.record_batch({"row": row, "bin": bin_, "n": counts[row, bin_]})

        partial_counts = candidates.mapInArrow(
            count_bins, "row bigint, bin bigint, n bigint"
        )
        bin_counts = (
            partial_counts.groupBy("row", "bin").agg(F.sum("n").alias("n")).toArrow()
        )
        histograms = np.zeros((n_queries, _BINS), np.int64)
        histograms[bin_counts["row"].to_numpy(), bin_counts["bin"].to_numpy()] = (
            bin_counts["n"].to_numpy()
        )
        ranges.narrow(rows, histograms[rows])

    score_ranges = _init_key_ranges(
        -bounds.reach,
        bounds.reach,
        np.full(n_queries, k),
        np.full(n_queries, _INT64.max),
    )
    while len(pending_rows := np.flatnonzero(score_ranges.low < score_ranges.high)):
        refine_ranges(
            score_ranges, pending_rows, lambda tile: (tile.scores, tile.eligible)
        )
    kth_score = score_ranges.low[:, None]

    # Use the bitwise complement of the ids so that the smallest id has the highest key.
    id_ranges = _init_key_ranges(
        ~bounds.highest_id,
        ~bounds.lowest_id,
        score_ranges.n_wanted,
        score_ranges.n_inside,
    )
    while len(
        pending_rows := np.flatnonzero(
            (id_ranges.n_inside > id_ranges.n_wanted) & (id_ranges.low < id_ranges.high)
        )
    ):
        refine_ranges(
            id_ranges,
            pending_rows,
            lambda tile: (
                ~tile.ids,
                tile.eligible & (tile.scores == kth_score[tile.rows]),
            ),
        )
    last_tied_id = ~id_ranges.low[:, None]

    def select_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _iter_score_tiles(batches, block, bounds, np.arange(n_queries)):
            min_score = kth_score[tile.rows] + (tile.ids > last_tied_id[tile.rows])
            row, col = np.nonzero(tile.eligible & (tile.scores >= min_score))
            query_ids = block.value[0][tile.rows[row]]
            yield pa.record_batch(
                {
                    "query_id": query_ids,
                    "vec_id": tile.ids[col],
                    "score": tile.scores[row, col],
                }
            )

    return candidates.mapInArrow(
        select_top_k, "query_id bigint, vec_id bigint, score bigint"
    )
