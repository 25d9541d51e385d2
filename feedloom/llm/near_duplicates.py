"""Near-duplicate detection by the Jaccard similarity of word shingles.

1. A single scan computes a digest of each document's shingle set and the LSH band keys of its fast similarity sketch.
   Documents with identical sets, however many, are deduplicated to the one with the smallest id.
2. Each bucket of documents sharing a band key selects its best-connected member as the *pivot*. Buckets with the
   same pivot form a *candidate group*, so a text is shuffled once per group rather than once per band.
3. Each group is split into blocks of bounded size. One task verifies each block, plus the pivot, on the full
   shingle sets and emits a spanning forest rather than all pairs. This fully resolves single-block groups and
   links a very large cluster of near duplicates in linear time.
4. In a multi-block group, members outside the pivot's component may still link across blocks. A bound from shingle
   counts prunes most of them. The rest are verified against the group, block by block. A candidate pair is
   therefore skipped only if it provably can't link or is already connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
)

from feedloom.bounded import stage_and_broadcast_if_small
from feedloom.errors import ConfigurationError
from feedloom.llm.arrays import (
    apply_arrow_udf,
    make_list_array,
    counts_to_offsets,
    make_struct_array,
)
from feedloom.llm.sketches import (
    band_keys,
    compute_similarity_sketches,
    pairwise_intersection_sizes,
    build_shingle_sets,
    label_components,
)
from feedloom.operators.graph import connected_components
from feedloom.workspace import Scratch, stage

# Blocks compared pairwise are larger by this factor, since each text is then shuffled once for every other block.
_PAIRED_BLOCK_FACTOR = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold for linking documents, and LSH settings for candidate generation.

    With the default bands, the false negative rate is 5 in 100,000 for a pair at 80% similarity, and 4 in 10 million
    at 85%. ``block_size`` bounds the documents per block, where a document with ``n`` shingles counts as
    ``1 + n / 2,048``. It affects memory and speed, but not the result.
    """

    percent: int = 80
    shingle_words: int = 5
    n_bands: int = 25
    band_width: int = 5
    block_size: int = 128
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.n_bands, self.band_width, self.block_size)
            < 1
        ):
            raise ConfigurationError(f"{self} is out of range")


def find_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is the one kept.
    A text shorter than a shingle counts as one shingle. A text that is null or has no words has no shingles and is
    never linked. A row with a null ``doc_id`` is never linked, has no component and is kept. Duplicate rows count as
    one document, and each gets the same result row. Other columns are ignored.
    """
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    with Scratch(documents.sparkSession) as scratch:
        signatures = _with_representative_id(
            scratch.stage(_compute_signatures(texts, similarity), "signatures"), scratch
        )
        candidate_groups = _build_candidate_groups(
            signatures.filter("n_shingles > 0 AND node = doc_id"), scratch
        )
        blocks = scratch.stage(
            texts.join(_assign_blocks(candidate_groups, similarity, scratch), "doc_id"),
            "blocks",
        )
        component_maps = [
            _merges(blocks.withColumn("node", col("doc_id")), similarity, scratch)
        ]

        split_groups = _relabel_nodes(
            blocks.filter("is_divided").withColumn("node", col("doc_id")).drop("tile"),
            component_maps,
        )
        if not split_groups.isEmpty():
            tiles = _assign_block_pairs(
                _find_unresolved_members(split_groups, similarity, scratch),
                similarity,
                scratch,
            )
            if not tiles.isEmpty():
                component_maps.append(
                    _merges(
                        split_groups.join(tiles, ["pivot", "doc_id"]),
                        similarity,
                        scratch,
                    )
                )

        relabelled = _relabel_nodes(
            signatures.select("doc_id", "n_shingles", "node"), component_maps
        )
        min_ids = (
            relabelled.groupBy("node")
            .agg(F.min("doc_id").alias("first"))
            .filter("first != node")
        )
        components = relabelled.join(
            stage_and_broadcast_if_small(min_ids, scratch), "node", "left"
        )
        components = components.selectExpr(
            "doc_id", "n_shingles", "coalesce(first, node) AS component_id"
        )
        return stage(
            components.withColumn("kept", expr("doc_id <=> component_id")), "groups"
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_duplicate_groups` marks as kept, with all their columns."""
    duplicate_ids = (
        find_duplicate_groups(documents, similarity).filter("NOT kept").select("doc_id")
    )
    duplicate_ids = stage_and_broadcast_if_small(
        duplicate_ids, Scratch(documents.sparkSession)
    )
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def build_signatures(batch: pa.Array) -> pa.StructArray:
        shingle_sets = build_shingle_sets(batch, similarity.shingle_words)
        sketches = compute_similarity_sketches(
            shingle_sets, similarity.n_bands * similarity.band_width, similarity.seed
        )
        keys = band_keys(sketches, similarity.n_bands)
        return make_struct_array(
            n_shingles=shingle_sets.sizes,
            digest=pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets.each()), pa.binary()
            ),
            buckets=make_list_array(
                keys.ravel(), np.arange(len(batch) + 1) * similarity.n_bands
            ),
        )

    signature = apply_arrow_udf(
        build_signatures,
        "text",
        "n_shingles bigint, digest binary, buckets array<bigint>",
    )
    return texts.select("doc_id", signature.alias("signature")).select(
        "doc_id", "signature.*"
    )


def _with_representative_id(signatures: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``node``, the smallest ``doc_id`` with the same shingle set, which represents those documents downstream."""
    linkable = signatures.withColumn(
        "digest", expr("if(n_shingles > 0 AND doc_id IS NOT NULL, digest, NULL)")
    )
    digest_groups = linkable.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    joined = linkable.join(
        stage_and_broadcast_if_small(digest_groups.filter("n > 1").drop("n"), scratch),
        "digest",
        "left",
    )
    return joined.withColumn("node", coalesce("first", "doc_id"))


def _build_candidate_groups(representatives: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``(pivot, doc_id, n_shingles)`` rows such that any two documents sharing a bucket also share a pivot."""
    entries = representatives.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = stage_and_broadcast_if_small(
        entries.groupBy("bucket").count().filter("count > 1"), scratch
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("doc_id"))
    entries = scratch.stage(
        entries.join(shared_buckets, "bucket").withColumn("company", total_bucket_size),
        "entries",
    )
    pivots = entries.groupBy("bucket").agg(
        expr("min(struct(-company, doc_id)).doc_id AS pivot")
    )
    groups = entries.join(
        stage_and_broadcast_if_small(pivots, scratch), "bucket"
    ).select("pivot", "doc_id", "n_shingles")
    return scratch.stage(groups.distinct(), "circles")


def _n_blocks(block_size: int, condition: str = "true") -> Column:
    """Return an aggregate expression for the number of blocks needed by the rows matching ``condition``."""
    return expr(f"ceil(sum(if({condition}, 1 + n_shingles / 2048, 0)) / {block_size})")


def _assign_blocks(
    groups: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Add each member's block key, ``tile``. The pivot is replicated to every block, but ``is_divided`` in only one."""
    block_counts = (
        groups.groupBy("pivot")
        .agg(_n_blocks(similarity.block_size).alias("n_blocks"))
        .filter("n_blocks > 1")
    )
    joined = groups.join(
        stage_and_broadcast_if_small(block_counts, scratch), "pivot", "left"
    ).fillna(1, "n_blocks")
    block_expr = "pmod(xxhash64(doc_id), n_blocks)"
    assigned = joined.withColumn(
        "block",
        expr(
            f"explode(if(doc_id = pivot, sequence(0L, n_blocks - 1), array({block_expr})))"
        ),
    )
    tile_exprs = (
        "xxhash64(pivot, block) AS tile",
        f"n_blocks > 1 AND block = {block_expr} AS is_divided",
    )
    return stage_and_broadcast_if_small(
        assigned.selectExpr(*groups.columns, *tile_exprs), scratch
    )


def _find_unresolved_members(
    members: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return members that may link to another component in their group. ``with_pivot`` flags the pivot's component.

    Suppose a member has ``n`` shingles, of which ``f`` occur in the pivot or in other components, and ``least`` is
    the size of the smallest remaining set. Its similarity to a candidate is at most ``f / (n + max(f, least) - f)``.
    This bound prunes documents that only share a passage, as well as heavily edited copies.
    """

    def hash_shingles(batch: pa.Array) -> pa.ListArray:
        shingle_sets = build_shingle_sets(batch, similarity.shingle_words)
        return make_list_array(
            shingle_sets.hashes.view(np.int64), counts_to_offsets(shingle_sets.sizes)
        )

    shingles = apply_arrow_udf(hash_shingles, "text", "array<bigint>")
    pivots = members.filter("doc_id = pivot").select(
        "pivot", col("node").alias("home"), shingles.alias("core")
    )
    member_cols = ["pivot", "doc_id", "n_shingles", "with_pivot"]
    compared = members.join(
        stage_and_broadcast_if_small(pivots, scratch), "pivot"
    ).withColumn("with_pivot", expr("node = home"))
    compared = scratch.stage(
        compared.select(
            *member_cols, "node", array_except(shingles, "core").alias("rest")
        ),
        "rests",
    )

    non_pivot_shingles = compared.withColumn("shingle", explode_outer("rest"))
    shared_shingles = (
        non_pivot_shingles.groupBy("pivot", "shingle")
        .agg(expr("min(node) < max(node) AS is_foreign"))
        .filter("is_foreign")
    )
    max_overlap = expr(
        "n_shingles - count(DISTINCT if(is_foreign, NULL, shingle)) AS f"
    )
    overlaps = (
        non_pivot_shingles.join(
            stage_and_broadcast_if_small(shared_shingles, scratch),
            ["pivot", "shingle"],
            "left",
        )
        .groupBy(*member_cols)
        .agg(max_overlap)
    )
    candidates = scratch.stage(
        overlaps.filter(f"100 * f >= {similarity.percent} * n_shingles"), "hopeful"
    )

    min_sizes = stage_and_broadcast_if_small(
        candidates.groupBy("pivot").agg(F.min("n_shingles").alias("least")), scratch
    )
    might_link = (
        f"100 * f >= {similarity.percent} * (n_shingles + greatest(f, least) - f)"
    )
    return candidates.join(min_sizes, "pivot").filter(might_link).select(*member_cols)


def _assign_block_pairs(
    members: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Assign each member one ``tile`` per block pair it belongs to, skipping pairs within the pivot's component."""
    block_size = _PAIRED_BLOCK_FACTOR * similarity.block_size
    block_counts = members.groupBy("pivot").agg(
        _n_blocks(block_size, "NOT with_pivot"), _n_blocks(block_size, "with_pivot")
    )
    joined = members.join(
        stage_and_broadcast_if_small(
            block_counts.toDF("pivot", "n_apart", "n_with").filter("n_apart > 0"),
            scratch,
        ),
        "pivot",
    )
    block_pairs = joined.selectExpr(
        "*",
        "if(with_pivot, n_apart + pmod(xxhash64(doc_id), n_with), pmod(xxhash64(doc_id), n_apart)) AS block",
        "explode(sequence(0L, n_apart + if(with_pivot, 0, n_with) - 1)) AS other",
    ).filter("other != block OR n_apart + n_with = 1")
    tile_expr = "xxhash64(pivot, least(block, other), greatest(block, other)) AS tile"
    return stage_and_broadcast_if_small(
        block_pairs.selectExpr("pivot", "doc_id", tile_expr), scratch
    )


def _merges(
    tiles: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Verify pairwise similarity within each ``tile`` and return the ``component`` of every linked ``node``."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in _group_batches_by_key(batches, "tile"):
            nodes = tile["node"].to_numpy()
            shingle_sets = build_shingle_sets(tile["text"], similarity.shingle_words)
            overlaps = pairwise_intersection_sizes(shingle_sets)
            adjacency = 100 * overlaps >= similarity.percent * (
                shingle_sets.sizes[:, None] + shingle_sets.sizes - overlaps
            )
            roots = nodes[label_components(adjacency)]
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )

    rows = (
        tiles.select("tile", "node", "text")
        .repartition("tile")
        .distinct()
        .sortWithinPartitions("tile", "node")
    )
    return stage_and_broadcast_if_small(
        connected_components(
            rows.mapInArrow(verify_tiles, "a bigint, b bigint"), scratch
        ),
        scratch,
    )


def _relabel_nodes(rows: DataFrame, component_maps: list[DataFrame]) -> DataFrame:
    """Replace each row's ``node`` with its component, applying the mappings in order."""
    for mapping in component_maps:
        rows = (
            rows.join(mapping, "node", "left")
            .withColumn("node", coalesce("component", "node"))
            .drop("component")
        )
    return rows


def _group_batches_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of consecutive rows with the same key."""
    pending = []
    for batch in batches:
        boundaries = [
            0,
            *np.flatnonzero(np.diff(batch[key].to_numpy())) + 1,
            len(batch),
        ]
        for start, end in pairwise(boundaries):
            if pending and pending[0][key][0] != batch[key][start]:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch.slice(start, end - start))
    if pending:
        yield pa.concat_batches(pending)
