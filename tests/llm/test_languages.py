from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from feedloom.llm import queries
from feedloom.llm.languages import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    stored,
    with_conflicting_columns,
)

SENTENCES = {
    "en": "the weather was lovely and the children played with their friends in the garden through the whole day",
    "de": "das Wetter war schön und die Kinder spielten mit ihren Freunden den ganzen Tag über im großen Garten",
    "ru": "погода была чудесной и дети весь день играли со своими друзьями в саду",
    "hi": "मौसम सुहावना था और बच्चे दिन भर बगीचे में खेलते रहे",
    "zh": "天气很好孩子们整天和朋友在花园里玩",
}


@pytest.fixture(scope="module")
def model(spark):
    texts = [*SENTENCES.values(), None, "12 34", "unlabelled"]
    langs = [*SENTENCES, "xx", "yy", None]
    return train_language_model(
        with_conflicting_columns(make_documents(spark, texts * 2, langs * 2))
    )


def test_viterbi_finds_optimal_path():
    def score_path(scores, path):
        return scores[range(len(path)), path].sum() - 1.5 * sum(
            a != b for a, b in pairwise(path)
        )

    rng = np.random.default_rng(0)
    lengths = rng.integers(0, 7, 60)
    scores = rng.integers(-3, 3, (lengths.sum(), 3)).astype(float)
    scores[rng.random(len(scores)) < 0.2, 0] = -np.inf
    offsets = np.cumsum(lengths)[:-1]
    for seq_scores, path in zip(
        np.split(scores, offsets),
        np.split(viterbi_decode(scores, lengths, 1.5), offsets),
        strict=True,
    ):
        assert not len(seq_scores) or score_path(seq_scores, path) == max(
            score_path(seq_scores, candidate)
            for candidate in product(range(3), repeat=len(seq_scores))
        )


def test_splits_mixed_language_text_into_spans_but_ignores_loanwords(spark, model):
    parts = [(lang, SENTENCES[lang]) for lang in ("en", "de", "hi", "en", "ru")]
    mixed_text = "😀 " + "! 42 ".join(text for _, text in parts)
    loanword_text = SENTENCES["en"].replace("children", "Kinder")
    result = collect_by_id(
        identify_languages(make_documents(spark, [mixed_text, loanword_text]), model),
        "lang_pred",
        "score",
        "spans",
    )
    assert [
        (span["lang"], mixed_text[span["begin"] : span["end"]]) for span in result[0][2]
    ] == parts
    assert result[0][0] == "en" and 0.4 < result[0][1] < 0.6
    assert result[1] == (
        "en",
        1.0,
        [{"begin": 0, "end": len(loanword_text), "lang": "en"}],
    )


def test_classifies_unseen_letters_by_script(spark, model):
    corpus = make_documents(spark, ["ЩЭЮЯ", "龍鳳", "garden花园"])
    spans = collect_by_id(
        identify_languages(corpus, model).selectExpr("doc_id", "spans.lang"), "lang"
    )
    assert spans == {0: ["ru"], 1: ["zh"], 2: ["en", "zh"]}


def test_edge_case_and_long_texts_are_undetermined_iff_they_have_no_letters(
    spark, model
):
    long_mostly_german_text = " ".join(
        [SENTENCES["en"]] * 2_000 + [SENTENCES["de"]] * 3_000
    )
    texts = [
        long_mostly_german_text,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "12 × 3 = 36 😀",
        "́",
        "αβγ",
    ]
    result = collect_by_id(
        identify_languages(
            with_conflicting_columns(make_documents(spark, texts)), model
        ),
        "lang_pred",
        "score",
    )
    assert model.languages == tuple(sorted(SENTENCES)) and result[0][0] == "de"
    for doc_id, text in enumerate(texts):
        (lang, score), has_letter = result[doc_id], any(map(str.isalpha, text or ""))
        assert (
            (lang in SENTENCES and 0 < score <= 1)
            if has_letter
            else (lang, score) == ("und", 0)
        )


def test_model_without_training_data_predicts_undetermined(spark):
    empty_df = make_documents(spark, [])
    model = train_language_model(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    assert collect_by_id(
        identify_languages(make_documents(spark, ["word", None]), model), "lang_pred"
    ) == {0: "und", 1: "und"}


def test_accuracy_on_held_out_documents(spark, corpus_dir):
    labels = stored(corpus_dir, "documents", "lang")
    predicted = collect_by_id(
        queries.language_predictions(spark, corpus_dir).filter("held_out"), "lang_pred"
    )
    assert (
        len(predicted) > 150
        and np.mean([lang == labels[doc_id] for doc_id, lang in predicted.items()])
        > 0.98
    )
