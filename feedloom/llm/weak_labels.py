"""Weakly supervised quality classifier that requires no labelled documents.

Heuristic labelling functions vote on every document. Expectation-maximisation (Dawid and Skene, 1979) uses their
agreement across the corpus to estimate each function's accuracy and the posterior probability that a document is
good. These soft labels train a linear model on hashed word and word-shape features, which can also score
documents on which every labelling function abstains.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, when

from feedloom.errors import ConfigurationError
from feedloom.llm.arrays import apply_model_udf, iter_slices
from feedloom.llm.learning import Adam, sigmoid
from feedloom.llm.samples import collect_texts, sample_by_hash, join_texts
from feedloom.llm.text_statistics import METRICS, repeated_word_mask, with_statistics
from feedloom.llm.words import WordSpans, splitmix64
from feedloom.workspace import Scratch

BAD, ABSTAIN, GOOD = range(3)
# Distinct vote patterns are collected to the driver; this limit caps them at 3**12 = 531,441.
MAX_LABELLING_FUNCTIONS = 12

_N_BUCKETS = 2**18
_MAX_SHAPE_LENGTH = 12
_SHAPE_OF_BYTE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
        + bytes(range(128, 256)),
        b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
    ),
    np.uint8,
).astype(np.int64)


@dataclass(frozen=True)
class LabellingFunction:
    """Votes bad, votes good or abstains based on SQL predicates over :data:`~feedloom.llm.text_statistics.METRICS`."""

    name: str
    bad_if: str
    good_if: str = "false"

    def vote(self) -> Column:
        return (
            when(expr(self.bad_if), BAD)
            .when(expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", "symbols_per_word > 0.1", "symbols_per_word < 0.02"),
    LabellingFunction("letters", "letter_share < 0.75", "letter_share > 0.9"),
    LabellingFunction("shouting", "capital_share > 0.4 OR exclamations_per_word > 0.3"),
    LabellingFunction(
        "function_words",
        "stop_word_share < 0.03 AND n_words >= 30",
        "stop_word_share BETWEEN 0.08 AND 0.6",
    ),
    LabellingFunction(
        "word_length", "mean_word_length NOT BETWEEN 3 AND 10 AND n_words >= 30"
    ),
    LabellingFunction(
        "sentences", "closed_line_share < 0.3", "closed_line_share > 0.6"
    ),
    LabellingFunction(
        "repeated_phrases", "repeat_word_share > 0.5", "repeat_word_share < 0.2"
    ),
    LabellingFunction("stutter", "doubled_word_share > 0.2"),
    LabellingFunction("repeated_lines", "dup_line_share > 0.3"),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior ``good_share`` and conditional vote probabilities ``vote_rates[is_good, lf_index, vote]``."""

    good_share: float
    vote_rates: np.ndarray

    def evidence(self) -> np.ndarray:
        """Return the log-likelihood ratio of good to bad for each labelling function and vote."""
        return np.log(self.vote_rates[1] / self.vote_rates[0])

    def prior(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each labelling function, excluding abstentions."""
        joint_bad = (1 - self.good_share) * self.vote_rates[0]
        joint_good = self.good_share * self.vote_rates[1]
        correct = joint_bad[:, BAD] + joint_good[:, GOOD]
        incorrect = joint_bad[:, GOOD] + joint_good[:, BAD]
        return correct / (correct + incorrect)

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        terms = (
            lit(log_ratios)[votes[lf_index]]
            for lf_index, log_ratios in enumerate(self.evidence().tolist())
        )
        return 1 / (1 + exp(-sum(terms, lit(self.prior()))))


@dataclass(frozen=True)
class QualityClassifier:
    """A linear classifier over hashed features, with the label model that produced its training labels."""

    label_model: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> pa.DoubleArray:
        words = WordSpans(texts)
        rows, buckets, values = _extract_features(words)
        logits = (
            np.bincount(rows, self.weights[buckets] * values, len(texts)) + self.bias
        )
        return pa.array(np.where(words.counts > 0, sigmoid(logits), 0.0))


def with_votes(
    documents: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
) -> DataFrame:
    """Apply the labelling functions to each document's full text and return ``doc_id`` and a ``votes`` array."""
    metric_exprs = (f"{sql} AS {name}" for name, sql in METRICS.items())
    metrics_df = with_statistics(documents.select("doc_id", "text")).selectExpr(
        "doc_id", *metric_exprs
    )
    return metrics_df.select(
        "doc_id", array(*(lf.vote() for lf in labelling_functions)).alias("votes")
    )


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, max_iterations: int = 500
) -> LabelModel:
    """Fit the label model by expectation-maximisation over distinct vote patterns and their document counts.

    A document is initially labelled bad if any labelling function votes bad. All counts use additive smoothing of
    0.5, so a function that always abstains, or an empty corpus, yields even odds rather than an error.
    """
    one_hot_votes = (patterns[:, :, None] == np.arange(3)).reshape(
        len(patterns), 3 * patterns.shape[1]
    )
    p_good = 1.0 - (patterns == BAD).any(axis=1)
    for _ in range(max_iterations):
        class_counts = np.stack([1 - p_good, p_good]) * counts
        votes = (class_counts @ one_hot_votes).reshape(2, -1, 3) + 0.5
        model = LabelModel(
            (class_counts[1].sum() + 0.5) / (counts.sum() + 1),
            votes / votes.sum(axis=2, keepdims=True),
        )
        p_good, prev_p_good = (
            sigmoid(model.prior() + one_hot_votes @ model.evidence().ravel()),
            p_good,
        )
        if np.allclose(p_good, prev_p_good, atol=1e-7):
            break
    return model


def train_classifier(
    documents: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    max_examples: int = 10_000,
    max_example_bytes: int = 16 * 2**20,
) -> QualityClassifier:
    """Fit the label model on the votes for all documents, then train the scorer on a soft-labelled sample.

    The sample contains at most ``max_examples`` untruncated texts, totalling at most ``max_example_bytes``.
    """
    if not 0 < len(labelling_functions) <= MAX_LABELLING_FUNCTIONS:
        raise ConfigurationError(
            f"there must be 1 to {MAX_LABELLING_FUNCTIONS} labellers"
        )
    with Scratch(documents.sparkSession) as scratch:
        votes_df = scratch.stage(with_votes(documents, labelling_functions), "votes")
        pattern_counts = votes_df.groupBy("votes").count().toArrow()
        patterns = (
            pattern_counts["votes"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(labelling_functions))
        )
        order = np.lexsort(patterns.T)
        label_model = fit_label_model(
            patterns[order], pattern_counts["count"].to_numpy()[order]
        )
        labels_df = sample_by_hash(votes_df, max_examples).select(
            "doc_id", label_model.posterior(col("votes")).alias("label")
        )
        sample = collect_texts(
            join_texts(labels_df, documents), max_examples, max_example_bytes
        )
    return QualityClassifier(
        label_model,
        *_fit_scorer(sample["text"].combine_chunks(), sample["label"].to_numpy()),
    )


def score_quality(
    documents: DataFrame, classifier: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text and a ``kept`` flag for scores of at least ``threshold``.

    Null texts and texts without words score 0. Identical texts get identical scores. No shuffle is required.
    """
    scored_df = documents.withColumn(
        "score", apply_model_udf(documents, classifier.score, "text", "double")
    )
    return scored_df.withColumn("kept", col("score") >= threshold)


def _extract_features(words: WordSpans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash bucket and value of each word frequency, shape frequency and text length feature.

    A word's shape encodes its length, the classes of its first and last bytes, and whether it is in a repeated phrase.
    """
    hashes = words.hashes()
    first_class = _SHAPE_OF_BYTE[words.data[words.starts]]
    last_class = _SHAPE_OF_BYTE[words.data[words.ends - 1]]
    coarse_shapes = (
        repeated_word_mask(words, hashes) * 256 + first_class
    ) * 256 + last_class
    shapes = (coarse_shapes + 2**17) * 16 + np.minimum(
        words.ends - words.starts, _MAX_SHAPE_LENGTH
    )
    length_bins = -1 - np.log2(words.counts + 1).astype(np.int64)

    feature_hashes = np.concatenate(
        [hashes, splitmix64(np.concatenate([coarse_shapes, shapes, length_bins]))]
    )
    rows = np.concatenate([np.tile(words.owners, 3), np.arange(words.n_texts)])
    values = np.concatenate(
        [np.tile(1 / words.counts[words.owners], 3), np.full(words.n_texts, 0.25)]
    )
    return rows, (feature_hashes % _N_BUCKETS).view(np.int64), values


def _fit_scorer(
    texts: pa.Array,
    targets: np.ndarray,
    n_steps: int = 150,
    learning_rate: float = 0.3,
    l2_penalty: float = 2e-6,
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularised logistic regression on soft labels and return its weights and bias."""
    weights = np.zeros(_N_BUCKETS + 1)
    if not len(texts):
        return weights[:-1], 0.0
    sizes, buckets, values = map(
        np.concatenate, zip(*map(_aggregate_features, iter_slices(texts)), strict=True)
    )
    offsets = np.cumsum(sizes) - sizes
    optimizer = Adam(weights, learning_rate)
    for _ in range(n_steps):
        errors = (
            sigmoid(np.add.reduceat(weights[buckets] * values, offsets) + weights[-1])
            - targets
        ) / len(texts)
        gradient = (
            np.bincount(buckets, np.repeat(errors, sizes) * values, _N_BUCKETS)
            + l2_penalty * weights[:-1]
        )
        optimizer.step(np.append(gradient, errors.sum()))
    return weights[:-1], float(weights[-1])


def _aggregate_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum features by text and bucket, returning the bucket count per text, the bucket indices and the sums."""
    rows, buckets, values = _extract_features(WordSpans(texts))
    flat_indices, inverse = np.unique(rows * _N_BUCKETS + buckets, return_inverse=True)
    sums = np.bincount(inverse, values).astype(np.float32)
    return (
        np.bincount(flat_indices // _N_BUCKETS),
        (flat_indices % _N_BUCKETS).astype(np.int32),
        sums,
    )
