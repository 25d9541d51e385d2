"""Toxicity scoring with a convolutional network, and flagging with per-language thresholds."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    least,
    lit,
    when,
)

from feedloom.bounded import collect_bounded, create_small_df
from feedloom.llm.arrays import apply_model_udf, iter_slices
from feedloom.llm.learning import sigmoid
from feedloom.llm.samples import (
    collect_texts,
    sample_by_hash,
    get_valid_labels,
    join_texts,
)
from feedloom.llm.text_cnn import TextCnn
from feedloom.workspace import Scratch

DEFAULT_THRESHOLD = 0.5

_THRESHOLD_STEPS = 100
# These documents are held out from training, so their scores are representative of unseen data.
_CALIBRATION_FILTER = "pmod(xxhash64('calibration', string(doc_id)), 8) = 0"
_FOLDS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A network trained on balanced classes, with the prior log-odds of toxicity and per-language thresholds."""

    network: TextCnn
    prior: float
    thresholds: Mapping[str, float] = field(default_factory=dict)

    def score(self, texts: pa.Array) -> pa.DoubleArray:
        return pa.array(
            sigmoid(self.network.logits(self.network.tokenize(texts)) + self.prior)
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 8_000,
    max_example_bytes: int = 20 * 2**20,
    min_toxic_per_language: int = 10,
) -> ToxicityModel:
    """Train on a sample of the labelled documents, and calibrate thresholds on all of them.

    The sample is limited to ``max_examples`` full texts, up to half from each class, and to ``max_example_bytes``.
    Null labels and labels with no matching document are ignored; if none remain, every text scores 0.5.
    Each ``lang`` with at least ``min_toxic_per_language`` toxic documents gets the threshold that maximizes F1 over
    all its labelled documents; other languages use :data:`DEFAULT_THRESHOLD`.

    The network is overconfident on its training texts, so calibration uses out-of-fold scores for them.
    Excluding them instead would remove most toxic documents, since the sample favours the minority class.
    """
    with Scratch(documents.sparkSession) as scratch:
        valid_labels = scratch.stage(
            get_valid_labels(labels, label_col, documents), "labels"
        )
        train_labels = valid_labels.filter(f"NOT {_CALIBRATION_FILTER}")
        n_toxic, n_clean = train_labels.selectExpr(
            "count_if(label)", "count_if(NOT label)"
        ).first()
        toxic, clean = (
            sample_by_hash(train_labels.filter(condition), max_examples // 2)
            for condition in ("label", "NOT label")
        )
        sample = collect_texts(
            join_texts(toxic.union(clean), documents), max_examples, max_example_bytes
        )
        model = ToxicityModel(
            _train_network(sample), math.log((n_toxic + 1) / (n_clean + 1))
        )

        scored = _score_out_of_sample(documents, model, sample)
        return replace(
            model,
            thresholds=calibrate(
                scored.join(valid_labels, "doc_id"), min_toxic_per_language
            ),
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each full text's ``score`` (0 to 1), the ``threshold`` for its ``lang``, and a boolean ``flagged`` column.

    The score depends only on the text, and null text is treated as empty. Null or uncalibrated languages
    use :data:`DEFAULT_THRESHOLD`. No shuffle is required.
    """
    new_columns = {
        "score": apply_model_udf(documents, model.score, "text", "double"),
        "threshold": _language_threshold(model),
    }
    return documents.withColumns(new_columns).withColumn(
        "flagged", expr("score >= threshold")
    )


def calibrate(scored: DataFrame, min_toxic: int) -> dict[str, float]:
    """Return the F1-maximizing threshold per language from ``(lang, score, label)``, taking the middle one on ties."""
    score_bin = least(floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1))
    bin_counts = (
        scored.filter("lang IS NOT NULL")
        .groupBy(col("lang").cast("string"), "label", score_bin)
        .count()
    )
    histograms = defaultdict(lambda: np.zeros((2, _THRESHOLD_STEPS)))
    for lang, is_toxic, bin_index, n in collect_bounded(bin_counts, "score counts"):
        histograms[lang][int(is_toxic), bin_index] = n

    thresholds = {}
    for lang, counts in sorted(histograms.items()):
        false_positives, true_positives = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]
        if true_positives[0] >= max(min_toxic, 1):
            f1 = (
                2
                * true_positives
                / (true_positives[0] + true_positives + false_positives)
            )[1:]
            best_bins = np.flatnonzero(f1 == f1.max()) + 1
            thresholds[lang] = int(best_bins[len(best_bins) // 2]) / _THRESHOLD_STEPS
    return thresholds


def _train_network(sample: pa.Table) -> TextCnn:
    network = TextCnn()
    if sample.num_rows:
        network.fit(
            network.tokenize(sample["text"].combine_chunks()),
            sample["label"].to_numpy(),
        )
    return network


def _score_out_of_sample(
    documents: DataFrame, model: ToxicityModel, sample: pa.Table
) -> DataFrame:
    """Return ``(doc_id, lang, score)``, scoring each document with a network not trained on any copy of its text."""
    fold_scores = create_small_df(
        documents.sparkSession,
        _cross_validate(sample, model.prior).items(),
        "digest string, fold_score double",
    )
    digest = expr("sha2(binary(coalesce(text, '')), 256) AS digest")
    scored = documents.select("doc_id", "lang", digest, "text").transform(
        score_toxicity, model
    )
    joined = scored.join(broadcast(fold_scores), "digest", "left")
    return joined.selectExpr("doc_id", "lang", "coalesce(fold_score, score) AS score")


def _cross_validate(sample: pa.Table, prior: float) -> dict[str, float]:
    """Return each text's out-of-fold score, keyed by its SHA-256 digest. Duplicate texts share a fold."""
    digests = np.array(
        [
            hashlib.sha256(text.as_py() or b"").hexdigest()
            for text in sample["text"].cast("binary")
        ]
    )
    folds = np.array([int(digest, 16) % _FOLDS for digest in digests])
    scores = {}
    for fold in np.unique(folds):
        model = ToxicityModel(_train_network(sample.filter(folds != fold)), prior)
        chunks = iter_slices(sample["text"].filter(folds == fold).combine_chunks())
        fold_scores = (
            score for chunk in chunks for score in model.score(chunk).to_pylist()
        )
        scores.update(zip(digests[folds == fold].tolist(), fold_scores, strict=True))
    return scores


def _language_threshold(model: ToxicityModel) -> Column:
    threshold_exprs = (
        when(col("lang").cast("string") == lang, threshold)
        for lang, threshold in model.thresholds.items()
    )
    return coalesce(*threshold_exprs, lit(DEFAULT_THRESHOLD))
