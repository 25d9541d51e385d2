from __future__ import annotations

import math
import random

import pytest
from pyspark.sql.functions import col

from feedloom.bounded import create_small_df
from feedloom.errors import SizeLimitError
from feedloom.llm import queries, statements
from feedloom.llm.top_k import quantize, top_k
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, run_sql


def make_vectors(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "vec_id bigint, vector array<bigint>").coalesce(3)
    )


def top_k_by_brute_force(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scored = (
            (-sum(a * b for a, b in zip(query, candidate, strict=False)), vec_id)
            for vec_id, candidate in candidate_rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], start=1)
        )


def test_query_matches_reference_sql(spark, large_corpus_dir):
    columns, rows = run_sql(statements.NEAREST_VECTORS_SQL, large_corpus_dir)
    result = queries.nearest_vectors(spark, large_corpus_dir)
    assert result.columns == columns
    assert_same_rows(result, rows)


@pytest.mark.parametrize("largest", [1, 10**9])
def test_ties_duplicates_extreme_ids_and_multiple_blocks_match_brute_force(
    spark, largest
):
    rng = random.Random(largest)
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-(10**6), 10**6), 600)]
    rows = [
        (vec_id, [rng.randint(-largest, largest) for _ in range(rng.randint(0, 4))])
        for vec_id in ids[:400]
    ]
    rows += [(vec_id, [largest] * 4) for vec_id in ids[400:]]
    query_rows = rows[:10] + rows[-3:]
    result = top_k(
        make_vectors(spark, query_rows),
        make_vectors(spark, rows),
        7,
        queries_per_block=8,
    )
    assert_same_rows(result, top_k_by_brute_force(query_rows, rows, 7))


def test_returns_all_candidates_when_fewer_than_k_and_skips_invalid_rows(spark):
    valid_rows = [(1, [1, 2]), (2, [0, 0]), (3, [-1, 5]), (3, [-1, 5])]
    vectors_df = make_vectors(
        spark, [*valid_rows, (4, None), (5, [1, None]), (None, [9, 9])]
    )
    assert_same_rows(
        top_k(vectors_df, vectors_df, 5),
        top_k_by_brute_force(valid_rows[:3], valid_rows, 5),
    )


@pytest.mark.parametrize("rows", [[], [(1, [3])], [(n, [0]) for n in range(9)]])
def test_handles_empty_table_single_vector_and_zero_vectors(spark, rows):
    assert_same_rows(
        top_k(make_vectors(spark, rows), make_vectors(spark, rows), 2),
        top_k_by_brute_force(rows, rows, 2),
    )


def test_score_overflow_raises_size_limit_error(spark):
    vectors_df = make_vectors(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(SizeLimitError):
        top_k(vectors_df, vectors_df, 1)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    quantized_df = create_small_df(spark, zip(vectors), "v array<float>").select(
        quantize(col("v"))
    )
    assert collect_rows(quantized_df) == [
        ([128, -1],),
        ([],),
        (None,),
        (None,),
        (None,),
        (None,),
    ]
