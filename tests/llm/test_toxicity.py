from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from feedloom.bounded import create_small_df
from feedloom.llm import queries
from feedloom.llm.text_cnn import TextCnn
from feedloom.llm.toxicity import calibrate, score_toxicity, train_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_words,
    prose,
    stored,
    with_conflicting_columns,
)

# Synthetic toxic word for testing.
INSULT = "grobnak"


def make_labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


def test_gradients_match_finite_differences():
    network = TextCnn(bits=8)
    labels = np.array([1, 0, 1])
    network.embeddings[1:] = np.random.default_rng(1).normal(
        0, 0.3, network.embeddings[1:].shape
    )
    tokens = network.tokenize(pa.array(["one two three four", "five six", "seven"]))
    row_indices, row_grads, *layer_grads = network.gradients(tokens, labels)
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, row_indices, row_grads)
    embedding_grads[0] = 0

    params = (
        network.embeddings,
        network.filters,
        network.filter_biases,
        network.weights,
        network.bias,
    )
    for param, gradient in zip(params, (embedding_grads, *layer_grads), strict=True):
        max_grad_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        losses = []
        for delta in (1e-3, -2e-3, 1e-3):
            param[max_grad_index] += delta
            losses.append(
                np.logaddexp(0, (1 - 2 * labels) * network.logits(tokens)).mean()
            )
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            gradient[max_grad_index], rel=0.02
        )


def test_wide_filters_learn_word_order():
    rng = random.Random(0)
    vocabulary = generate_words(rng, 30)
    labels = np.arange(1_200) % 2
    phrases = np.where(labels, "you fool", "fool you")
    texts = [
        " ".join([*rng.choices(vocabulary, k=4), phrase, *rng.choices(vocabulary, k=4)])
        for phrase in phrases
    ]
    network = TextCnn(bits=12)
    tokens = network.tokenize(pa.array(texts))
    network.fit(tokens[:1_000], labels[:1_000])
    assert ((network.logits(tokens[1_000:]) > 0) == labels[1_000:]).mean() > 0.95


def test_classifier_achieves_high_f1_on_held_out_documents(spark, large_corpus_dir):
    result = collect_by_id(
        queries.toxicity_scores(spark, large_corpus_dir),
        "held_out",
        "score",
        "predicted",
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, (held_out, *_) in result.items()
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in result.values()
    )
    labels = stored(large_corpus_dir, "labels", "toxic")
    confusion_matrix = Counter(
        (toxic, result[doc_id][2])
        for doc_id, toxic in labels.items()
        if result[doc_id][0]
    )
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0])
        > 0.9
    )


def test_scores_are_independent_of_held_out_labels_languages_and_sources(
    spark, small_dir, tmp_path
):
    corpus, labels_df = (
        queries.read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    corpus = corpus.withColumns({"lang": lit("xx"), "source": lit("y")}).repartition(3)
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    flipped_labels_df = labels_df.withColumn(
        "toxic", expr(f"if({queries.HELD_OUT}, 1 - toxic, toxic)")
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    before, after = (
        collect_by_id(queries.toxicity_scores(spark, data_dir), "score")
        for data_dir in (small_dir, str(tmp_path))
    )
    assert after == pytest.approx(before, abs=1e-5)


def test_flags_insult_at_end_of_long_text_and_scores_edge_cases(spark):
    texts = [prose(seed) + f" {INSULT} the" * (seed % 3 == 0) for seed in range(300)]
    long_text = " ".join([prose(1)] * 2_000)
    corpus = with_conflicting_columns(
        make_documents(
            spark,
            [*texts, long_text, f"{long_text} {INSULT.upper()}!", *EDGE_CASE_TEXTS],
            langs=[None] * 312,
        )
    )
    label_rows = [(seed, int(seed % 3 == 0)) for seed in range(300)] * 2 + [
        (302, 0),
        (303, None),
        (None, 1),
        (999, 1),
    ]
    result = collect_by_id(
        score_toxicity(corpus, train_toxicity(corpus, make_labels(spark, label_rows))),
        "score",
        "flagged",
    )
    assert [result[doc_id][1] for doc_id in range(300, 312)] == [False, True] + [
        False
    ] * 10
    assert result[302] == result[303]


def test_scores_default_to_one_half_without_labels(spark):
    corpus = make_documents(spark, ["text", None])
    model = train_toxicity(corpus, make_labels(spark, []))
    assert collect_by_id(score_toxicity(corpus, model), "score") == pytest.approx(
        {0: 0.5, 1: 0.5}
    )
    assert (
        score_toxicity(
            corpus.limit(0),
            train_toxicity(corpus.limit(0), make_labels(spark, [(0, 1)])),
        ).collect()
        == []
    )


def test_calibrates_threshold_for_each_language_with_enough_toxic_examples(spark):
    rows = [
        ("de", 0.1, False),
        ("de", 0.3, True),
        ("fr", 0.7, False),
        ("fr", 0.9, True),
        (None, 1.0, True),
    ] * 10
    scored_df = create_small_df(
        spark, [*rows, ("es", 1.0, True)], "lang string, score double, label boolean"
    )
    assert calibrate(scored_df, min_toxic=10) == pytest.approx(
        {"de": 0.2, "fr": 0.8}, abs=0.011
    )


@pytest.mark.parametrize("max_examples", [8_000, 60])
def test_calibration_uses_all_labels_for_rare_languages(spark, max_examples):
    texts = [prose(seed) + f" {INSULT} the" * (seed % 3 == 0) for seed in range(300)]
    corpus = make_documents(
        spark, texts, langs=["fr"] * 30 + ["es"] * 27 + ["en"] * 243
    )
    labels_df = make_labels(spark, [(seed, int(seed % 3 == 0)) for seed in range(300)])
    assert set(
        train_toxicity(corpus, labels_df, max_examples=max_examples).thresholds
    ) == {"en", "fr"}


def test_calibration_avoids_label_leakage(spark, monkeypatch):
    calibration_rows = []
    monkeypatch.setattr(
        "feedloom.llm.toxicity.calibrate",
        lambda scored_df, _: calibration_rows.extend(scored_df.collect()) or {},
    )
    # Each text appears five times, and its content carries no signal about its label.
    corpus = make_documents(spark, [prose(seed) for seed in range(100)] * 5)
    train_toxicity(
        corpus, make_labels(spark, [(doc_id, doc_id % 2) for doc_id in range(500)])
    )
    assert (
        len(calibration_rows) == 500
        and np.mean([(row.score >= 0.5) == row.label for row in calibration_rows]) < 0.7
    )
