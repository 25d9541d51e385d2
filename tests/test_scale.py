"""Tests for cluster scalability: query plans, size limits and the shared directory."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from feedloom.bounded import (
    collect_bounded,
    collect_bounded_by_entity,
    broadcast_if_small,
)
from feedloom.errors import SizeLimitError, ResourceUnavailableError
from feedloom.operators.records import parse_log_records
from feedloom.plans.transform import transform_records
from feedloom.queries.index import jobs_by_name
from feedloom.session import session_settings, repartition_small_scan
from feedloom.workspace import Scratch, shared_root
from tests.support import get_executed_plan

JOBS = jobs_by_name()

# Maximum number of shuffles allowed in each job's result plan, with automatic broadcast joins disabled.
EXPECTED_SHUFFLE_COUNTS = {
    "lookback_scan": 0,
    "unwrap_envelope": 0,
    "flatten_structs": 0,
    "explode_children": 0,
    "filter_active": 0,
    "row_ordinal": 1,
    "dedup_first": 1,
    "dedup_records": 1,
    "dedup_last": 1,
    "shape_profile": 1,
    "date_parse_audit": 1,
    "snapshot_diff": 1,
    "order_total_reconciliation": 1,
    "null_profile": 2,
    "replay_conflicts": 2,
    "late_arrival_profile": 2,
    "order_payment_status": 3,
    "product_sales_and_returns": 3,
}


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_plans_avoid_python_udfs_and_stay_within_shuffle_limit(spark, small_dir, name):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(JOBS[name](spark, small_dir))
    assert not re.search(
        "EvalPython|InPandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )
    assert plan.count("ENSURE_REQUIREMENTS") <= EXPECTED_SHUFFLE_COUNTS[name]
    assert plan.count("concat([, ") <= 1, "each document is to be parsed once"
    assert (
        plan.count('concat({"skipped":, ') <= 1
    ), "and one that fails is to be examined once"


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(JOBS["order_total_reconciliation"](spark, small_dir))
    assert "PushedFilters: [IsNotNull(order_id)]" in plan
    assert (
        "products:array<struct<quantity:double,price:double>>" in plan
        and "customer" not in plan
    )


def test_lookup_is_broadcast_only_within_limit_and_never_truncated(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for limit, is_broadcast in ((100, True), (99, False)):
            joined_df = spark.range(1_000).join(
                broadcast_if_small(spark.range(100), limit), "id"
            )
            assert (
                "BroadcastHashJoin" in get_executed_plan(joined_df),
                joined_df.count(),
            ) == (is_broadcast, 100)


def test_lookup_with_few_large_rows_is_materialized_and_not_broadcast(spark):
    wide_df = spark.range(40).selectExpr(
        "id", "array(repeat('x', 1000000)) AS texts", "uuid() AS computation"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        lookup_df = broadcast_if_small(wide_df)
        assert "Broadcast" not in get_executed_plan(
            spark.range(99).join(lookup_df, "id")
        ) and "uuid" not in get_executed_plan(lookup_df)


def test_entity_exceeding_metadata_limit_does_not_affect_other_entities(spark):
    df = spark.range(31).selectExpr(
        "if(id < 11, 'wide', if(id < 21, 'a', 'b')) AS entity"
    )
    results = collect_bounded_by_entity(df, "paths", limit=10)
    assert (len(results["a"]), len(results["b"]), type(results["wide"])) == (
        10,
        10,
        SizeLimitError,
    )


def test_feed_with_few_active_rows_preserves_scan_parallelism(spark):
    record_expr = "struct(if(id % 200 = 0, 'A', 'P') AS state, array(struct(sha2(string(id), 512))) AS lines, id AS code)"
    log_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "id AS seq", "'thing' AS entity", f"to_json({record_expr}) AS payload"
    )
    family = transform_records(parse_log_records(log_df), Scratch(spark))[
        "thing"
    ].family
    assert family.root.n_rows == 100 and family.records.rdd.getNumPartitions() > 1
    assert not any(
        "Coalesce" in get_executed_plan(table) for table in family.tables().values()
    )


def test_collect_bounded_raises_instead_of_truncating_over_limit(spark):
    assert len(collect_bounded(spark.range(10), "numbers", limit=10)) == 10
    with pytest.raises(SizeLimitError, match="more than 10 numbers"):
        collect_bounded(spark.range(11), "numbers", limit=10)


def test_large_input_is_not_repartitioned(spark):
    assert "Exchange" not in get_executed_plan(
        repartition_small_scan(spark.range(10**12), "id")
    )


def test_cluster_requires_configured_shared_directory():
    def make_fake_session(master, checkpoint_dir):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
        )

    assert shared_root(make_fake_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    assert Path(shared_root(make_fake_session("local[2]", None))).is_dir()
    with pytest.raises(ResourceUnavailableError, match="spark.checkpoint.dir"):
        shared_root(make_fake_session("yarn", None))


def test_scratch_tables_are_staged_in_shared_directory_and_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        staged_file = Path(
            scratch.stage(spark.range(3), "numbers")
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert staged_file.is_relative_to(shared_root(spark)) and staged_file.exists()
    assert not staged_file.exists() and Path(shared_root(spark)).exists()
