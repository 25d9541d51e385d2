from __future__ import annotations

import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from feedloom.bounded import create_small_df
from feedloom.llm import queries
from feedloom.workspace import stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_rows

# Fake card number for testing.
CARD = "4111111111111111"


def write_tables(spark, data_dir, corpus, labels):
    corpus.write.parquet(f"{data_dir}/documents.parquet")
    create_small_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    low_quality_texts = [prose(seed).replace(" ", "### ") for seed in range(100, 110)]
    texts = [
        f"{prose(0)} Pay with {CARD}.",
        *map(prose, range(1, 30)),
        *low_quality_texts,
        prose(1),
        f"{prose(2)} Yes.",
        *EDGE_CASE_TEXTS,
    ]
    corpus = with_conflicting_columns(
        make_documents(spark, texts, sources=["books"] * 3 + [None] * (len(texts) - 3))
    )
    write_tables(
        spark,
        tmp_path,
        corpus,
        [(doc_id, int(doc_id < 30)) for doc_id in range(10, 37)],
    )

    docs, stage_outputs = corpus, []
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, str(tmp_path)), name)
        assert (
            docs.dtypes == corpus.dtypes
            and docs.filter("KEPT != 'clash' OR copies != 'clash'").isEmpty()
        )
        stage_outputs.append(sorted(collect_rows(docs.select("doc_id", "text"))))
    filtered, deduplicated, pseudonymized, mixed = stage_outputs
    assert (
        list(dict(filtered)) == [*range(30), 40, 41] and deduplicated == filtered[:30]
    )
    assert (
        pseudonymized[1:] == deduplicated[1:]
        and CARD not in pseudonymized[0][1]
        and len(pseudonymized[0][1]) == len(texts[0])
    )
    assert (
        Counter(mixed).most_common(3) == [(row, 3) for row in pseudonymized[:3]]
        and len(mixed) == 30
    )

    reference_tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)
    )
    encoded = sorted(
        collect_rows(corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids"))
    )
    assert encoded == [
        (doc_id, reference_tokenizer.encode(text, add_bos=True, add_eos=True))
        for doc_id, text in mixed
    ]


@pytest.mark.parametrize("texts", [[], [None, "too short"]])
def test_empty_or_fully_filtered_corpus_returns_no_rows(spark, tmp_path, texts):
    write_tables(spark, tmp_path, make_documents(spark, texts), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
