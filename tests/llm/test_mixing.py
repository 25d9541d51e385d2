from __future__ import annotations

import random
from collections import Counter

import pytest

from feedloom.bounded import create_small_df
from feedloom.llm import queries, statements
from feedloom.llm.mixing import cyclic_weights, apply_mix, plan_mix, with_copy_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows, run_sql


def sizes(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, source string, size bigint")
    )


def weights(spark, weight_by_source):
    return create_small_df(
        spark, weight_by_source.items(), "source string, weight double"
    )


def test_source_mix_matches_and_meets_sql_targets(spark, corpus_dir):
    columns, rows = run_sql(statements.SOURCE_TARGETS_SQL, corpus_dir)
    result = queries.source_mix(spark, corpus_dir)
    assert_same_rows(result.select(*columns), rows)
    assert (
        "Python" not in get_executed_plan(result)
        and result.filter("taken > 3 * size").isEmpty()
    )
    per_source = result.groupBy("source", "target").agg({"taken": "sum", "size": "max"})
    assert per_source.filter("abs(`sum(taken)` - target) > `max(size)` / 2").isEmpty()


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    rng = random.Random(0)
    rows = [(n, "hot", rng.randint(1, 19)) for n in range(30_000)]
    rows += [
        (-1, "tiny", 100),
        (-2, "small", 50_000),
        (-3, None, 7),
        (-4, "void", None),
        (-5, "unweighted", 10),
    ]
    sizes_df = sizes(spark, rows)
    total = sum(size or 0 for *_, size in rows)
    plan = plan_mix(
        sizes_df,
        weights(
            spark, {"hot": 1, "tiny": 10, "small": 1, None: 1, "void": 1, "absent": 9}
        ),
    )
    capped = {"tiny": 300, "small": 150_000, None: 21, "void": 0, "unweighted": 0}
    targets = {**capped, "hot": total - sum(capped.values())}
    assert dict(collect_rows(plan.select("source", "target"))) == pytest.approx(targets)
    sampled_totals_df = (
        with_copy_counts(sizes_df, plan)
        .selectExpr("source", "nvl(size, 0) * copies AS n")
        .groupBy("source")
        .sum()
    )
    assert dict(collect_rows(sampled_totals_df)) == pytest.approx(targets, abs=9.5)


def test_sampling_depends_on_seed_and_not_on_partitioning(spark):
    sizes_df = sizes(spark, [(n, "web", 1) for n in range(200)])

    def get_copy_counts(df, seed):
        return collect_by_id(
            with_copy_counts(
                df, plan_mix(df, weights(spark, {"web": 1}), share=1.5, seed=seed)
            ),
            "copies",
        )

    baseline = get_copy_counts(sizes_df, 1)
    assert Counter(baseline.values()) == {1: 100, 2: 100}
    assert (
        baseline
        == get_copy_counts(sizes_df.repartition(7), 1)
        != get_copy_counts(sizes_df, 2)
    )


def test_oversized_mix_repeats_every_row_max_epochs_times(spark):
    texts = [*EDGE_CASE_TEXTS, prose(0, 100_000)]
    corpus = with_conflicting_columns(
        make_documents(spark, texts, sources=[None, "a"] * 5 + ["b"])
    )
    corpus = corpus.union(corpus.filter("doc_id = 4"))
    word_counts_df = queries.stage_word_counts(corpus)
    assert collect_by_id(word_counts_df, "size") == {
        doc_id: len(split_words(text)) for doc_id, text in enumerate(texts)
    }
    mixed_df = apply_mix(
        corpus,
        plan_mix(
            word_counts_df, cyclic_weights(word_counts_df, [1]), share=10, max_epochs=2
        ),
    )
    assert mixed_df.dtypes == corpus.dtypes
    assert_same_rows(mixed_df, collect_rows(corpus) * 2)


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = ["", "Z", "a", "src10", "src2", "￿", "😀", None]
    sizes_df = sizes(spark, [(0, source, 1) for source in sources[::-1] * 2])
    assert_same_rows(
        cyclic_weights(sizes_df, [5, 2, 1]),
        zip(sources, [5.0, 2.0, 1.0] * 3, strict=False),
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_mix_is_empty_for_corpus_without_words(spark, texts):
    corpus = make_documents(spark, texts)
    assert (
        apply_mix(
            corpus, queries.plan_standard_mix(queries.stage_word_counts(corpus))
        ).collect()
        == []
    )
