"""Span-level language identification.

A word's script rules out languages that aren't written in it. The remaining languages are scored on the word's
character n-grams, using counts from labelled documents. Viterbi decoding then assigns a language to every word,
with a penalty for each language switch, so that a loanword doesn't start a new span but a quoted sentence does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedloom.bounded import collect_bounded
from feedloom.llm.arrays import (
    make_list_array,
    apply_model_udf,
    counts_to_offsets,
    iter_slices,
    make_struct_array,
)
from feedloom.llm.frames import with_struct_fields
from feedloom.llm.scripts import GRAM_LENGTH, N_SCRIPTS, Alphabet, ScriptRuns

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_N_BUCKETS = 2**_BUCKET_BITS
# Each language's feature vector holds its n-gram bucket counts, followed by its word count per script.
_N_FEATURES = _N_BUCKETS + N_SCRIPTS
# Smoothing weight of the all-language background distribution. It bounds the penalty for a single rare n-gram.
_BACKGROUND_SHARE = 0.02
_SCORING_BYTES = 2**17
_DECODING_CELLS = 2**25


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities per n-gram bucket and language, plus a script mask (0 for candidate languages, else -inf)."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    script_scores: np.ndarray
    alphabet: Alphabet
    switch_penalty: float

    def label(self, texts: pa.Array) -> pa.StructArray:
        slice_results = zip(
            *map(self._scored_words, iter_slices(texts, _SCORING_BYTES)), strict=True
        )
        word_counts, starts, ends, scores = map(np.concatenate, slice_results)
        path = viterbi_decode(scores, word_counts, self.switch_penalty)
        text_indices = np.repeat(np.arange(len(texts)), word_counts)
        labels = pa.array([*self.languages, UNDETERMINED])

        flat_indices = text_indices * len(self.languages) + path
        n_letters = np.bincount(
            flat_indices, ends - starts, len(texts) * len(self.languages)
        ).reshape(len(texts), -1)
        first_words = np.flatnonzero(np.diff(flat_indices, prepend=-1))
        last_words = np.flatnonzero(np.diff(flat_indices, append=-1))
        spans = make_struct_array(
            begin=starts[first_words],
            end=ends[last_words],
            lang=labels.take(path[first_words]),
        )
        return make_struct_array(
            lang_pred=labels.take(
                np.where(word_counts > 0, n_letters.argmax(axis=1), len(self.languages))
            ),
            score=n_letters.max(axis=1) / np.maximum(n_letters.sum(axis=1), 1),
            spans=make_list_array(
                spans, np.searchsorted(first_words, counts_to_offsets(word_counts))
            ),
        )

    def _scored_words(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the word count per text, each word's start and end offsets in its text, and its language scores."""
        words = ScriptRuns(texts, self.alphabet)
        position_scores = sum(
            self.gram_scores.take(buckets, axis=0)
            for buckets in words.gram_buckets(_BUCKET_BITS)
        )
        scores = np.add.reduceat(
            position_scores, words.starts
        ) + self.script_scores.take(words.scripts, axis=0)
        offsets = np.repeat(words.text_offsets[:-1], words.counts)
        return (
            words.counts,
            (words.starts - offsets).astype(np.int32),
            (words.ends - offsets).astype(np.int32),
            scores,
        )


def train_language_model(
    documents: DataFrame,
    label_col: str = "lang",
    switch_penalty: float = 12.0,
    min_script_share: float = 0.02,
) -> LanguageModel:
    """Train on n-gram and script counts from the full text of all labelled documents. Tasks emit only the counts.

    A language is a candidate for a script if at least ``min_script_share`` of its words use it. A script with no
    candidates allows every language. ``switch_penalty`` is in nats. Up to :data:`MAX_LANGUAGES` labels are supported.
    If there are no labelled words, the model predicts :data:`UNDETERMINED` for every text.
    """
    labelled = documents.select(
        "text", col(label_col).cast("string").alias("label")
    ).dropna()
    distinct_labels = (
        documents.select(col(label_col).cast("string")).dropna().distinct()
    )
    languages = sorted(
        language
        for (language,) in collect_bounded(distinct_labels, "languages", MAX_LANGUAGES)
    )

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = Alphabet()
        counts = np.zeros(len(languages) * _N_FEATURES, np.int64)
        for batch in batches:
            for language in pc.unique(batch["label"]).to_pylist():
                language_counts = counts[languages.index(language) * _N_FEATURES :][
                    :_N_FEATURES
                ]
                for texts in iter_slices(
                    batch["text"].filter(pc.equal(batch["label"], language)),
                    _SCORING_BYTES,
                ):
                    language_counts += _feature_counts(ScriptRuns(texts, alphabet))
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        labelled.mapInArrow(count_features, "cell bigint, n bigint")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _N_FEATURES))
    counts.reshape(-1)[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    seen = counts.any(axis=1)
    if not seen.any():
        return _build_model(
            (UNDETERMINED,), np.ones((1, _N_FEATURES)), switch_penalty, min_script_share
        )
    return _build_model(
        tuple(np.array(languages, object)[seen]),
        counts[seen],
        switch_penalty,
        min_script_share,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``spans`` of ``(begin, end, lang)``, the top language by letters (``lang_pred``) and its share (``score``).

    Span offsets are zero-based code points, from the start of the first word to the end of the last. Ties between
    languages are broken by name, ascending. A text that is null or has no letters is :data:`UNDETERMINED`, with
    score 0 and no spans. Prediction uses the full text and no other column, and requires no shuffle.
    """
    schema = "lang_pred string, score double, spans array<struct<begin: int, end: int, lang: string>>"
    slice_size = _DECODING_CELLS // max(len(model.languages), 8)
    return with_struct_fields(
        documents, apply_model_udf(documents, model.label, "text", schema, slice_size)
    )


def _feature_counts(words: ScriptRuns) -> np.ndarray:
    gram_counts = sum(
        np.bincount(buckets, minlength=_N_BUCKETS)
        for buckets in words.gram_buckets(_BUCKET_BITS)
    )
    gram_counts[0] = 0
    return np.concatenate(
        [gram_counts, np.bincount(words.scripts, minlength=N_SCRIPTS)]
    )


def _build_model(
    languages: tuple[str, ...],
    counts: np.ndarray,
    penalty: float,
    min_script_share: float,
) -> LanguageModel:
    gram_probs, script_shares = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts, [_N_BUCKETS])
    )
    background = gram_probs.mean(axis=0) + 1 / counts.sum()
    gram_scores = (
        np.log(_BACKGROUND_SHARE + (1 - _BACKGROUND_SHARE) * gram_probs / background)
        / GRAM_LENGTH
    )
    gram_scores[:, 0] = 0
    is_candidate = script_shares >= min_script_share
    script_scores = np.where(is_candidate | ~is_candidate.any(axis=0), 0, -np.inf)
    tables = (
        np.ascontiguousarray(table.T, np.float32)
        for table in (gram_scores, script_scores)
    )
    return LanguageModel(languages, *tables, Alphabet(), penalty)


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the Viterbi state at each step for a batch of sequences, where each state change costs ``penalty``.

    ``scores`` has one row per step, with the sequences concatenated, and one column per state. Decoding is
    vectorized across sequences: they are sorted by descending length, so the active ones always form a prefix.
    """
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    steps = np.arange(len(scores)) - np.repeat(counts_to_offsets(lengths)[:-1], lengths)
    step_offsets = counts_to_offsets(np.bincount(steps))
    packed_indices = step_offsets[steps] + np.repeat(ranks, lengths)
    # For each step after the first: (previous step's offset, this step's offset, number of active sequences).
    transitions = list(
        zip(
            step_offsets.tolist(),
            step_offsets[1:].tolist(),
            np.diff(step_offsets)[1:].tolist(),
        )
    )

    path_scores = np.empty(scores.shape[::-1])
    path_scores[:, packed_indices] = scores.T
    for prev_offset, offset, n_active in transitions:
        prev_scores = path_scores[:, prev_offset : prev_offset + n_active]
        path_scores[:, offset : offset + n_active] += np.maximum(
            prev_scores, np.maximum.reduce(prev_scores) - penalty
        )

    states = path_scores.argmax(axis=0)
    keeps_state = path_scores >= path_scores.max(axis=0) - penalty
    columns = np.arange(len(scores))
    for prev_offset, offset, n_active in reversed(transitions):
        current_states = states[offset : offset + n_active]
        prev_slice = slice(prev_offset, prev_offset + n_active)
        np.copyto(
            states[prev_slice],
            current_states,
            where=keeps_state[current_states, columns[prev_slice]],
        )
    return states[packed_indices]
