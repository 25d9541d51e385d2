from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, substring

from feedloom.llm import queries
from feedloom.llm.feistel import permute_number
from feedloom.llm.sharding import assign_shards, write_shards
from feedloom.session import session_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_rows


def assert_balanced_and_contiguous(sharded_df, n_rows, n_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_rows(sharded_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    expected_sizes = {
        shard: len(range(shard, n_rows, n_shards))
        for shard in range(min(n_shards, n_rows))
    }
    assert {shard: sorted(slots) for shard, slots in slots_by_shard.items()} == {
        shard: list(range(n)) for shard, n in expected_sizes.items()
    }


@pytest.mark.parametrize("n", [1, 2, 3, 7, 10, 64, 101, 10_101])
def test_cycle_walking_permutes_any_range(spark, n):
    permuted = [
        value
        for (value,) in collect_rows(
            spark.range(n).select(permute_number(col("id"), n, seed=3))
        )
    ]
    assert sorted(permuted) == list(range(n))
    assert n < 10_000 or (
        abs(np.corrcoef(permuted, range(n))[0, 1]) < 0.04
        and len(set(np.diff(permuted))) > n / 2
    )


def test_permutation_stays_in_range_for_a_trillion_rows(spark):
    n = 10**12 + 1
    permuted = {
        value
        for (value,) in collect_rows(
            spark.range(n - 500, n).select(permute_number(col("id"), n, seed=0))
        )
    }
    assert len(permuted) == 500 and 0 <= min(permuted) < n / 10 < max(permuted) < n


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(1_003).selectExpr("id * id - 500 AS doc_id")
    sharded_df = assign_shards(df, 8)
    assert_balanced_and_contiguous(sharded_df, 1_003, 8)
    assert collect_by_id(sharded_df, "row_number") == {
        index * index - 500: index for index in range(1_003)
    }
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        repartitioned_assignments = collect_by_id(
            assign_shards(df.repartition(5), 8), "shard", "slot"
        )
    assert (
        repartitioned_assignments
        == collect_by_id(sharded_df, "shard", "slot")
        != collect_by_id(assign_shards(df, 8, seed=1), "shard", "slot")
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_duplicate_rows_and_null_ids_get_unique_slots(spark, texts):
    corpus = with_conflicting_columns(make_documents(spark, texts)).replace(
        0, None, "doc_id"
    )
    sharded_df = assign_shards(corpus.union(corpus), 3)
    assert_balanced_and_contiguous(sharded_df, 2 * len(texts), 3)
    assert (
        set(sharded_df.columns) == {*corpus.columns, "row_number"}
        and sharded_df.filter("_place != 'clash'").isEmpty()
    )


def test_query_reports_size_and_checksum_for_every_text(spark, tmp_path):
    make_documents(spark, EDGE_CASE_TEXTS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = queries.shard_assignments(spark, str(tmp_path))
    contents = enumerate((text or "").encode() for text in EDGE_CASE_TEXTS)
    expected = {
        doc_id: (len(content) + 1, zlib.crc32(content), "rows", None)
        for doc_id, content in contents
    }
    assert collect_by_id(
        result, "size", "text_crc32", "law", "grown_shard"
    ) == expected and "Python" not in get_executed_plan(result)
    assert_balanced_and_contiguous(result, len(EDGE_CASE_TEXTS), 8)


def test_query_computes_size_and_checksum_after_shuffle(spark, tmp_path, monkeypatch):
    def assign_shards_and_truncate(df, *args, **kwargs):
        # Simulate data corruption by truncating the text.
        return assign_shards(df, *args, **kwargs).withColumn(
            "text", substring("text", 1, 3)
        )

    monkeypatch.setattr(queries.sharding, "assign_shards", assign_shards_and_truncate)
    make_documents(spark, ["whole text"]).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_by_id(
        queries.shard_assignments(spark, str(tmp_path)), "size", "text_crc32"
    ) == {0: (4, zlib.crc32(b"who"))}


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_shards(
            assign_shards(spark.range(600).toDF("doc_id"), 2), f"{tmp_path}/shards"
        )
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(300))
