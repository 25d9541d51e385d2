from __future__ import annotations

import re
from collections import Counter

import numpy as np

from feedloom.bounded import create_small_df
from feedloom.llm import queries, statements
from feedloom.llm.quality_rules import (
    DecisionList,
    apply_rules,
    fit_sequential_covering,
    drop_rejected,
    learn_rules,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    stored,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_executed_plan, run_sql

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_by_brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, quality int")


def test_statistics_for_edge_case_long_and_repeated_texts_match_brute_force(spark):
    half_repeated = " ".join(
        [*map(str, range(25)), *map(str, range(100, 150)), *map(str, range(25))]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(1, 200_000) + " <b> & #",
        prose(2, 49),
        prose(3, 50),
        half_repeated,
    ]
    result = apply_rules(
        with_conflicting_columns(make_documents(spark, texts)), DecisionList()
    )
    assert collect_by_id(result, *BASE_COLUMNS) == dict(
        enumerate(map(base_by_brute_force, texts))
    )
    assert all(
        kept != failed
        for kept, failed in collect_by_id(result, "kept", "base_failed").values()
    )


def test_query_matches_reference_sql(spark, corpus_dir):
    columns, rows = run_sql(statements.TEXT_STATISTICS_SQL, corpus_dir)
    result = queries.quality_rule_results(spark, corpus_dir)
    assert result.columns[: len(columns) + 1] == [*columns, "kept"]
    assert_same_rows(result.select(*columns), rows)


def test_sequential_covering_learns_conjunction_and_threshold_despite_label_noise():
    rng = np.random.default_rng(0)
    a, b, c, noise = rng.random((4, 6_000))
    features = {"a": a, "b": b, "c": c, "noise": noise}
    should_reject = ((a > 0.7) & (b <= 0.4)) | (c > 0.9)
    rules = fit_sequential_covering(
        features, should_reject ^ (rng.random(len(should_reject)) < 0.02)
    ).rules
    rejected = np.any(
        [
            np.all([condition.holds(features) for condition in rule.conditions], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert sorted(
        sorted(condition.measure for condition in rule.conditions) for rule in rules[:2]
    ) == [["a", "b"], ["c"]]
    assert (rejected == should_reject).mean() > 0.99


def test_constant_features_produce_no_rules():
    assert (
        fit_sequential_covering({"a": np.ones(30)}, np.arange(30) % 2 == 0)
        == DecisionList()
    )


def test_learned_rules_generalize_to_held_out_documents(spark, large_corpus_dir):
    corpus, labels_df = (
        queries.read_table(spark, large_corpus_dir, name)
        for name in ("documents", "labels")
    )
    rules = learn_rules(corpus, labels_df.filter("doc_id % 2 = 0"))
    predictions = collect_by_id(
        apply_rules(corpus, rules).filter("doc_id % 2 = 1 AND NOT base_failed"), "kept"
    )
    labels = stored(large_corpus_dir, "labels", "quality")
    confusion_matrix = Counter(
        (labels[doc_id], kept)
        for doc_id, kept in predictions.items()
        if doc_id in labels
    )
    assert (
        confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]
    )


def test_drop_rejected_filters_rows_and_preserves_columns(spark):
    texts = [
        prose(seed) if seed % 4 else prose(seed).replace(" ", " | ")
        for seed in range(40)
    ]
    corpus = with_conflicting_columns(make_documents(spark, [*texts, None]))
    label_rows = [(seed, int(seed % 4 > 0)) for seed in range(30)] * 2 + [
        (31, None),
        (None, 0),
        (999, 0),
    ]
    filtered_df = drop_rejected(
        corpus, learn_rules(corpus, make_labels(spark, label_rows))
    )
    assert_same_rows(
        filtered_df, [tuple(row) for row in corpus.filter("doc_id % 4 > 0").collect()]
    )
    assert get_executed_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(filtered_df)


def test_empty_tables_produce_no_rules(spark):
    empty_df = make_documents(spark, [])
    assert learn_rules(empty_df, make_labels(spark, [(1, 0)])) == DecisionList()
    assert (
        learn_rules(make_documents(spark, ["text"]), make_labels(spark, []))
        == DecisionList()
    )
    assert apply_rules(empty_df, DecisionList()).collect() == []
