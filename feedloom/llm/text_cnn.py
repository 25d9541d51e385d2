"""A convolutional text classifier (Kim, 2014) in numpy.

Each word vector is the sum of a few rows of a hashed embedding table. Convolutions of several widths are followed
by global max pooling and a linear layer that outputs a logit. Because of max pooling, a predictive phrase
contributes equally regardless of text length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedloom.llm.arrays import counts_to_offsets, iter_slices
from feedloom.llm.learning import Adam, sigmoid
from feedloom.llm.words import WordSpans, splitmix64

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Each word maps to one row per prefix length, plus two whole-word rows so a single collision can't alias two words.
_STEM_BYTES = (4, 5, 7)
_ROWS_PER_WORD = 2 + len(_STEM_BYTES)
_PADDING = 0
_WINDOW_BATCH_SIZE = 8_192
_FAMILIAR_TEXTS = 5
_EMBEDDING_RATE, _DENSE_RATE = 1.5, 0.01
# The square root of a count has a standard deviation of about 0.5, so this margin is two standard deviations.
_ROOT_MARGIN = 1.0


class TextCnn:
    """A CNN classifier over the per-word embedding indices returned by :meth:`tokenize`."""

    def __init__(
        self,
        widths: Sequence[int] = (1, 2, 3),
        n_filters: int = 8,
        embedding_dim: int = 8,
        bits: int = 19,
        seed: int = 0,
    ) -> None:
        self._random = np.random.default_rng(seed)
        self._span = max(widths)
        # Store all filters in one matrix, zero-padding narrower filters to the maximum width.
        filter_widths = np.repeat(widths, n_filters)
        self._reach = (
            np.repeat(np.arange(self._span), embedding_dim) < filter_widths[:, None]
        )
        self.embeddings = np.zeros((2**bits, embedding_dim), np.float32)
        self.filters = (
            self._random.normal(0, 0.3, self._reach.shape) * self._reach
        ).astype(np.float32)
        self.filter_biases = np.zeros(len(filter_widths), np.float32)
        self.weights = self._random.normal(0, 0.1, len(filter_widths)).astype(
            np.float32
        )
        self.bias = np.zeros(1, np.float32)

    def tokenize(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the embedding indices of the lowercased words in each text."""
        tokens = []
        for chunk in iter_slices(texts):
            words = WordSpans(pc.utf8_lower(chunk), _SEPARATORS)
            word_hashes = words.hashes()
            stem_hashes = (
                words.hash_spans(words.starts, np.minimum(words.ends, words.starts + n))
                for n in _STEM_BYTES
            )
            keys = [
                word_hashes,
                word_hashes >> np.uint64(32),
                *(splitmix64(stem + n) for stem, n in zip(stem_hashes, _STEM_BYTES)),
            ]
            indices = np.stack(
                [
                    key.astype(np.uint32) % np.uint32(len(self.embeddings) - 1) + 1
                    for key in keys
                ],
                axis=1,
            )
            tokens += np.split(indices.view(np.int32), words.offsets[1:-1])
        return tokens

    def logits(self, tokens: Sequence[np.ndarray]) -> np.ndarray:
        """Return the logit of each text. Windows are batched to bound memory use without truncating long texts."""
        indices, offsets = self._padded(tokens)
        pooled = np.full((len(self.filters), len(tokens)), -np.inf, np.float32)
        for start in range(0, offsets[-1], _WINDOW_BATCH_SIZE):
            end = min(start + _WINDOW_BATCH_SIZE, offsets[-1])
            feature_maps = (
                self.filters @ self._windows(indices[start : end + self._span - 1]).T
            )
            text_slice = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, end),
            )
            batch_max = np.maximum.reduceat(
                feature_maps, np.maximum(offsets[text_slice] - start, 0), axis=1
            )
            np.maximum(pooled[:, text_slice], batch_max, out=pooled[:, text_slice])
        return (np.maximum(pooled.T + self.filter_biases, 0) * self.weights).sum(
            axis=1, dtype=float
        ) + self.bias

    def fit(
        self,
        tokens: Sequence[np.ndarray],
        labels: np.ndarray,
        n_steps: int = 600,
        batch_size: int = 16,
    ) -> None:
        """Train all layers by stochastic gradient descent on the cross-entropy loss."""
        self._start_from_counts(tokens, labels)
        dense_params = (self.filters, self.filter_biases, self.weights, self.bias)
        optimizers = [Adam(param, _DENSE_RATE) for param in dense_params]
        for batch in self._batches(labels, n_steps, batch_size):
            embedding_indices, embedding_grads, *dense_grads = self.gradients(
                [tokens[index] for index in batch], labels[batch]
            )
            np.subtract.at(
                self.embeddings, embedding_indices, _EMBEDDING_RATE * embedding_grads
            )
            self.embeddings[_PADDING] = 0
            for optimizer, grad in zip(optimizers, dense_grads, strict=True):
                optimizer.step(grad)

    def gradients(
        self, tokens: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the embedding indices to update and the mean loss gradients for them and each dense parameter."""
        indices, offsets = self._padded(tokens)
        windows = self._windows(indices)
        feature_maps = self.filters @ windows.T
        max_positions = (
            np.stack(
                [
                    segment.argmax(axis=1)
                    for segment in np.hsplit(feature_maps, offsets[1:-1])
                ]
            )
            + offsets[:-1, None]
        )
        features = np.maximum(
            feature_maps[np.arange(len(self.filters)), max_positions]
            + self.filter_biases,
            0,
        )

        logit_grads = (
            (sigmoid(features @ self.weights + self.bias) - labels) / len(labels)
        ).astype(np.float32)
        feature_grads = logit_grads[:, None] * self.weights * (features > 0)
        filter_grads = (
            np.einsum("tf,tfw->fw", feature_grads, windows[max_positions]) * self._reach
        )
        embedding_grads = (feature_grads[:, :, None] * self.filters).reshape(
            -1, 1, self.embeddings.shape[1]
        )
        embedding_indices = indices[
            max_positions[:, :, None] + np.arange(self._span)
        ].reshape(-1, _ROWS_PER_WORD)
        return (
            embedding_indices,
            embedding_grads,
            filter_grads,
            feature_grads.sum(axis=0),
            logit_grads @ features,
            logit_grads.sum(keepdims=True),
        )

    def _padded(self, tokens: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated tokens, padded so no window spans two texts, and each text's window offset."""
        padding = np.full((self._span, _ROWS_PER_WORD), _PADDING, np.int32)
        indices = np.concatenate(
            [part for text_tokens in tokens for part in (padding, text_tokens)]
            + [padding[1:]]
        )
        return indices, counts_to_offsets(
            [len(text_tokens) + self._span for text_tokens in tokens]
        )

    def _windows(self, indices: np.ndarray) -> np.ndarray:
        vectors = sum(self.embeddings.take(column, axis=0) for column in indices.T)
        return np.hstack(
            [
                vectors[shift : len(indices) - self._span + 1 + shift]
                for shift in range(self._span)
            ]
        )

    def _start_from_counts(
        self, tokens: Sequence[np.ndarray], labels: np.ndarray
    ) -> None:
        """Initialize the first embedding dimension with each row's association with the positive class.

        Max pooling propagates gradients to only a few words per text, so rare words are seldom updated after random
        initialization. The value is a lower confidence bound on the log rate ratio, so chance associations stay at
        zero. The other dimensions are randomly initialized only for frequent rows, so unseen words add no signal.
        """
        doc_freqs = np.zeros((2, len(self.embeddings)), np.float32)
        for text_tokens, label in zip(tokens, labels, strict=True):
            doc_freqs[int(label), text_tokens] += 1
        class_totals = np.maximum(doc_freqs.sum(axis=1, keepdims=True), 1)
        positive_lower_bound = (
            np.maximum(np.sqrt(doc_freqs[1]) - _ROOT_MARGIN, 0) ** 2 / class_totals[1]
        )
        negative_upper_bound = (
            np.sqrt(doc_freqs[0]) + _ROOT_MARGIN
        ) ** 2 / class_totals[0]
        frequent_indices = np.flatnonzero(doc_freqs.sum(axis=0) >= _FAMILIAR_TEXTS)
        self.embeddings[frequent_indices] = self._random.normal(
            0, 0.02, (len(frequent_indices), self.embeddings.shape[1])
        )
        self.embeddings[:, 0] = (
            np.log(np.maximum(positive_lower_bound / negative_upper_bound, 1))
            / _ROWS_PER_WORD
        )
        self.filters[:, 0] = np.abs(self.filters[:, 0]) + 0.5
        self.weights[:] = np.abs(self.weights)
        # A positive bias avoids dead ReLUs, which get no gradient, when no single word separates the classes.
        self.filter_biases[:] = 0.1

    def _batches(
        self, labels: np.ndarray, n_steps: int, batch_size: int
    ) -> Iterator[np.ndarray]:
        """Yield class-balanced batches of randomly sampled example indices."""
        class_indices = [np.flatnonzero(labels == label) for label in np.unique(labels)]
        for _ in range(n_steps if class_indices else 0):
            yield np.concatenate(
                [
                    self._random.choice(indices, batch_size // 2)
                    for indices in class_indices
                ]
            )
