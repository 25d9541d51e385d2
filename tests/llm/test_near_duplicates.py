from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from feedloom.llm import near_duplicates, queries, statements
from feedloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
)
from feedloom.llm.sketches import ShingleSets, compute_similarity_sketches
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_words,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, run_sql


def shingles_of(text):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def groups_by_brute_force(texts, threshold_percent):
    shingle_sets, groups = list(map(shingles_of, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            groups[a] != groups[b]
            and shingle_sets[a]
            and 100 * len(shingle_sets[a] & shingle_sets[b])
            >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
        ):
            merged = groups[a], groups[b]
            groups = [min(merged) if group in merged else group for group in groups]
    return {
        doc_id: (len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    }


def collect_duplicate_groups(corpus, **settings):
    return collect_by_id(
        find_duplicate_groups(corpus, SimilarityConfig(**settings)),
        "n_shingles",
        "component_id",
        "kept",
    )


def apply_random_edits(rng, words, n_edits):
    edited = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        edited[index] = f"edit{rng.randrange(3)}"
    return edited


@pytest.mark.parametrize("size", [1, 5, 40, 3_000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    elements = np.random.default_rng(size).integers(
        0, 2**63, (300, 5 * size), np.uint64
    )
    full_sketches, subset_sketches = (
        compute_similarity_sketches(
            ShingleSets(elements[:, :n].ravel(), np.full(300, n)), 125
        )
        for n in (5 * size, 4 * size)
    )
    agreement = (full_sketches == subset_sketches).mean(axis=1)
    assert full_sketches.max() < np.iinfo(np.uint64).max
    assert agreement.mean() == pytest.approx(
        0.8, abs=0.01
    ) and agreement.std() < 1.15 * np.sqrt(0.8 * 0.2 / 125)


def test_query_matches_reference_sql(spark, corpus_dir):
    columns, rows = run_sql(statements.NEAR_DUPLICATE_GROUPS_SQL, corpus_dir)
    result = queries.near_duplicate_groups(spark, corpus_dir)
    assert result.columns == columns
    assert_same_rows(result, rows)


def test_edge_case_long_and_borderline_texts_match_brute_force(spark):
    words = list(map(str, range(104)))
    long_text = prose(0, 100_000)
    at_threshold = " ".join(words[:89])
    below_threshold = " ".join(words[16:])
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "b a",
        "a  b\n",
        "É",
        "é",
        " ".join(words),
        at_threshold,
        below_threshold,
    ]
    texts += [long_text, f"{long_text} more", long_text[: len(long_text) // 2]]
    assert collect_duplicate_groups(
        with_conflicting_columns(make_documents(spark, texts)), percent=85
    ) == groups_by_brute_force(texts, 85)


@pytest.mark.parametrize("block_size", [3, 512])
def test_large_groups_chains_and_shared_passages_match_brute_force(spark, block_size):
    rng = random.Random(0)
    base = generate_words(rng, 150)
    passage = generate_words(rng, 90)
    chain = [generate_words(rng, 120)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    variants = [apply_random_edits(rng, base, rng.randint(0, 4)) for _ in range(150)]
    variants += [apply_random_edits(rng, variant, 1) for variant in variants[:50]]
    overlapping = [passage + generate_words(rng, rng.randint(3, 40)) for _ in range(80)]
    texts = [" ".join(words) for words in (*chain, *variants, *overlapping)]
    rng.shuffle(texts)
    assert collect_duplicate_groups(
        make_documents(spark, texts), percent=85, block_size=block_size
    ) == groups_by_brute_force(texts, 85)


def test_verification_cost_is_linear_for_large_group_with_outliers(spark, monkeypatch):
    rng = random.Random(1)
    original_merges = near_duplicates._merges
    verified_counts = []
    base = generate_words(rng, 200)
    variants = [apply_random_edits(rng, base, 1) for _ in range(600)]
    outliers = [
        [*words[:170], *generate_words(rng, n)]
        for words in variants[:5]
        for n in (5, 30)
    ]
    texts = [" ".join(words) for words in (base, *variants, *outliers)]

    def spy_on_merges(tiles, *args):
        verified_counts.append(tiles.count())
        return original_merges(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_merges", spy_on_merges)
    assert collect_duplicate_groups(
        make_documents(spark, texts), block_size=16
    ) == groups_by_brute_force(texts, 80)
    assert sum(verified_counts) < 8 * len(texts)


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    corpus = with_conflicting_columns(
        make_documents(
            spark, [prose(1), prose(1) + " end", None, None, prose(2), prose(1)]
        )
    )
    corpus = corpus.replace(5, None, "doc_id").union(corpus.filter("doc_id = 4"))
    assert_same_rows(
        drop_near_duplicates(corpus),
        [tuple(row) for row in corpus.filter("NOT doc_id <=> 1").collect()],
    )


def test_empty_table_has_no_groups(spark):
    assert collect_duplicate_groups(make_documents(spark, [])) == {}
