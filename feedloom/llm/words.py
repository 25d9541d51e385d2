"""Vectorised word tokenisation and hashing for batches of texts, using NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedloom.llm.arrays import to_bytes_and_offsets

WHITE_SPACE = b" \t\n\v\f\r"

_LANE_BYTES = 8
_MAX_LANE_HASH_BYTES = 4 * _LANE_BYTES
_LANE_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(_LANE_BYTES + 1)], np.uint64
)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 step, a bijective 64-bit mix in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


class WordSpans:
    """The words in a batch of texts, stored as spans of a single byte buffer of newline-terminated texts."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE) -> None:
        empty, newline = (pa.scalar(text, texts.type) for text in ("", "\n"))
        self.data, self.text_offsets = to_bytes_and_offsets(
            pc.binary_join_element_wise(texts.fill_null(""), empty, newline)
        )
        padded = self.data.tobytes() + separators[:1] * _LANE_BYTES
        self._lanes = np.ndarray(len(self.data), "<u8", padded, strides=1)

        in_word = np.frombuffer(
            padded.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.n_texts = len(texts)
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)
        self.owners = np.repeat(np.arange(self.n_texts), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.hash_spans(self.starts, self.ends)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each full span. Hashing is vectorised for short spans, eight bytes at a time."""
        lengths = ends - starts
        hashes = splitmix64(
            self._lanes[starts] & _LANE_MASKS[np.minimum(lengths, _LANE_BYTES)]
        ) + lengths.astype(np.uint64)
        pending = np.flatnonzero(lengths > _LANE_BYTES)
        for offset in range(_LANE_BYTES, _MAX_LANE_HASH_BYTES, _LANE_BYTES):
            remaining_bytes = lengths[pending] - offset
            lane = (
                self._lanes[starts[pending] + offset]
                & _LANE_MASKS[np.minimum(remaining_bytes, _LANE_BYTES)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ lane)
            pending = pending[remaining_bytes > _LANE_BYTES]
        view = memoryview(self.data)
        spans = zip(starts[pending].tolist(), ends[pending].tolist(), strict=True)
        hashes[pending] = np.array(
            [xxhash.xxh3_64_intdigest(view[start:end]) for start, end in spans],
            np.uint64,
        )
        return hashes

    def windows(
        self, hashes: np.ndarray, ngram_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the hash of each n-gram that does not cross a text boundary."""
        n_ngrams = max(len(hashes) - ngram_size + 1, 0)
        ngram_hashes = hashes[:n_ngrams]
        for offset in range(1, ngram_size):
            ngram_hashes = splitmix64(ngram_hashes) ^ hashes[offset : offset + n_ngrams]
        start_indices = np.flatnonzero(
            self.owners[:n_ngrams] == self.owners[ngram_size - 1 :]
        )
        return start_indices, ngram_hashes[start_indices]

    def count_per_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text. ``selection`` is a boolean mask or an array of word indices."""
        return np.bincount(self.owners[selection], minlength=self.n_texts)
