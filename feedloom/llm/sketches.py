"""Vectorized shingling, similarity sketches and exact set intersections for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedloom.llm.arrays import counts_to_offsets, iter_slices
from feedloom.llm.words import WordSpans, splitmix64

_EMPTY_BIN = np.iinfo(np.uint64).max
_ROUND_SHIFT = np.uint64(48)
_SHINGLES_PER_PRODUCT = 4_096


@dataclass(frozen=True)
class ShingleSets:
    """The distinct 64-bit shingle hashes of each text in a batch, concatenated into one flat array."""

    hashes: np.ndarray
    sizes: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def each(self) -> list[np.ndarray]:
        return np.split(self.hashes, counts_to_offsets(self.sizes)[1:-1])


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's ``width``-word shingles after ASCII lowercasing. A shorter text with words is one shingle."""
    sets = []
    for batch in iter_slices(texts):
        words = WordSpans(pc.ascii_lower(batch))
        word_hashes = words.hashes()
        _, shingles = words.windows(word_hashes, width)
        shingles_by_text = np.split(
            shingles, counts_to_offsets(np.maximum(words.counts - width + 1, 0))[1:-1]
        )
        for text_index in np.flatnonzero((words.counts > 0) & (words.counts < width)):
            text_hash = np.zeros(1, np.uint64)
            for word_hash in word_hashes[
                words.offsets[text_index] : words.offsets[text_index + 1]
            ]:
                text_hash = splitmix64(text_hash ^ word_hash)
            shingles_by_text[text_index] = text_hash
        sets += map(_distinct, shingles_by_text)
    return ShingleSets(np.concatenate(sets), np.array(list(map(len, sets))))


def _distinct(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def compute_similarity_sketches(
    sets: ShingleSets, n_bins: int, seed: int = 0
) -> np.ndarray:
    """Compute each set's fast similarity sketch (Dahlgaard, Knudsen and Thorup, 2017) as a row of ``n_bins`` values.

    Each round hashes every element to a bin and a value, and a bin keeps the minimum value from the earliest
    round that hit it. A set is finished once all its bins are filled, usually after a few rounds. From round
    ``n_bins`` on, each round puts all elements into the next bin, so every bin of a non-empty set gets filled.
    The probability that two sketches match in a bin equals the Jaccard similarity of their sets, and the number
    of matches satisfies the same Chernoff bounds as MinHash with independent hash functions.
    """
    sketches = np.full((len(sets.sizes), n_bins), _EMPTY_BIN)
    elements = sets.hashes
    set_ids = sets.owners
    active_sets = np.flatnonzero(sets.sizes)
    for round_index, key in enumerate(
        splitmix64(np.arange(2 * n_bins) + 2 * n_bins * seed)
    ):
        hashes = splitmix64(elements ^ key)
        bins = (
            (hashes.astype(np.uint32) * np.int64(n_bins)) >> 32
            if round_index < n_bins
            else round_index - n_bins
        )
        values = np.uint64(round_index) << _ROUND_SHIFT | hashes >> (
            np.uint64(64) - _ROUND_SHIFT
        )
        np.minimum.at(sketches.reshape(-1), set_ids * n_bins + bins, values)

        has_empty_bins = sketches[active_sets].max(axis=1) == _EMPTY_BIN
        if not has_empty_bins.any():
            break
        if not has_empty_bins.all():
            active_mask = np.repeat(has_empty_bins, sets.sizes[active_sets])
            elements = elements[active_mask]
            set_ids = set_ids[active_mask]
            active_sets = active_sets[has_empty_bins]
    return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band of each sketch to an LSH key. Different bands never share a key."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for values in np.moveaxis(sketches.reshape(len(sketches), n_bands, -1), 2, 0):
        keys = splitmix64(keys) ^ values
    return keys.view(np.int64)


def pairwise_intersection_sizes(sets: ShingleSets) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, using incidence matrix products."""
    order = np.argsort(sets.hashes)
    hashes = sets.hashes[order]
    set_ids = sets.owners[order]
    is_first = np.concatenate([[True], hashes[1:] != hashes[:-1]])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersection_sizes = np.zeros((len(sets.sizes), len(sets.sizes)), np.int64)
    for block_start in range(0, columns.max(initial=-1) + 1, _SHINGLES_PER_PRODUCT):
        block = slice(
            *np.searchsorted(
                columns, [block_start, block_start + _SHINGLES_PER_PRODUCT]
            )
        )
        incidence = np.zeros(
            (len(sets.sizes), columns[block][-1] - block_start + 1), np.float32
        )
        incidence[set_ids[block], columns[block] - block_start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    for root in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [root] if labels[root] == root else []
        while len(frontier):
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels > root))
            labels[frontier] = root
    return labels
