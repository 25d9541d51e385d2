"""Test streaming job recovery from a crash after a batch is written but before it is committed."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name

from feedloom.bounded import create_small_df
from feedloom.plans.merge import CurrentFamily
from feedloom.sinks.bucketed import BucketedTable
from feedloom.streaming import jobs, matching
from feedloom.streaming.run import (
    LARGE_STATE_SETTINGS,
    process_available_data,
    replay,
    read_parquet_stream,
)
from tests.support import assert_same_rows, make_response, responses, collect_rows

JANUARY = datetime(2024, 1, 15)
JUNE = datetime(2024, 6, 15)


@pytest.fixture
def deliver(spark, tmp_path):
    """Append one DataFrame per input stream, then run the job from its checkpoint on all available data."""

    def run(job, *dfs):
        for index, df in enumerate(dfs):
            df.coalesce(1).write.mode("append").parquet(f"{tmp_path}/inbox/{index}")
        streams = [
            read_parquet_stream(spark, f"{tmp_path}/inbox/{i}", df.schema)
            for i, df in enumerate(dfs)
        ]
        process_available_data(
            spark,
            job(*streams, str(tmp_path)),
            {**LARGE_STATE_SETTINGS, "spark.sql.shuffle.partitions": "2"},
        )

    return run


@pytest.fixture
def deliver_with_stop(deliver, monkeypatch):
    """Like ``deliver``, but crash the job right after its first call to the given function, then restart it."""

    def run(target, attr_name, job, *dfs):
        original_func = getattr(target, attr_name)

        def call_then_fail(*args):
            original_func(*args)
            raise RuntimeError("stopped")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(target, attr_name, call_then_fail)
            deliver(job, *dfs)
        deliver(job, *(df.limit(0) for df in dfs))

    return run


def test_out_of_order_earliest_delivery_is_kept_and_counted_once(
    spark, tmp_path, deliver, deliver_with_stop
):
    def make_payments(*rows):
        return create_small_df(
            spark, rows, "seq bigint, id bigint, received_at timestamp_ntz"
        )

    job = partial(jobs.first_deliveries, key="id")
    deliver(job, make_payments((5, 1, JUNE), (6, None, JUNE)))
    deliver_with_stop(
        BucketedTable,
        "merge",
        job,
        make_payments((2, 1, JANUARY), (2, 1, JANUARY), (7, None, JUNE)),
    )
    assert_same_rows(
        jobs.read_stored_table(spark, str(tmp_path)),
        [(2, 1, JANUARY, 3), (6, None, JUNE, 2)],
    )


def test_family_recovers_from_crash_between_table_merges(
    spark, tmp_path, deliver, deliver_with_stop
):
    def make_deals(*rows):
        schema = "seq bigint, id bigint, state string, received_at timestamp_ntz, lines array<struct<n: int>>"
        return create_small_df(
            spark, [(*row[:4], [{"n": n} for n in row[4]]) for row in rows], schema
        )

    open_family = partial(
        CurrentFamily,
        path=str(tmp_path),
        schema=make_deals().schema,
        entity="deal",
        key="id",
        array="lines",
    )
    job = partial(jobs.current_family, open_family=open_family)
    deliver(
        job,
        make_deals(
            (10, 1, "A", JANUARY, [1, 2]),
            (11, 2, "A", JANUARY, [3]),
            (12, 3, "A", JANUARY, [4]),
        ),
    )
    deliver_with_stop(
        BucketedTable,
        "merge",
        job,
        make_deals((20, 1, "A", JUNE, [5]), (21, 2, "P", JUNE, [6])),
    )
    deliver(job, make_deals((15, 1, "A", JUNE, [7]), (16, 2, "A", JUNE, [8])))

    assert_same_rows(
        open_family(spark).parents.read().select("id", "seq"), [(1, 20), (3, 12)]
    )
    assert_same_rows(
        open_family(spark).children.read().select("deal_row_id", "n"), [(1, 5), (3, 4)]
    )
    assert_same_rows(open_family(spark).versions.read(), [(1, 20), (2, 21), (3, 12)])


def test_pairs_are_matched_exactly_once_regardless_of_arrival_order(
    spark, tmp_path, deliver, deliver_with_stop
):
    def make_events(*rows):
        df = create_small_df(spark, rows, "seq bigint, received_at timestamp_ntz")
        return df.selectExpr(
            "*", "1L AS order_id", "'A' AS state", "seq AS cashin_id", "1D AS amount"
        )

    deadline = JANUARY + timedelta(30)
    job = matching.match_payments
    after_deadline = deadline + timedelta(microseconds=1)
    deliver(job, make_events(), make_events((1, deadline), (2, after_deadline)))
    deliver_with_stop(
        matching,
        "write_table",
        job,
        make_events((10, JANUARY)),
        make_events((1, deadline)),
    )
    deliver(job, make_events(), make_events((1, deadline), (3, JANUARY), (3, JANUARY)))
    pairs_df = matching.read_stored_pairs(spark, str(tmp_path)).select(
        "order_seq", "cashin_seq", "wait_seconds"
    )
    assert_same_rows(pairs_df, [(10, 1, 30 * 86_400), (10, 3, 0)])


def test_salting_distributes_hot_key_pairs_across_tasks(spark, tmp_path):
    received_at_sql = (
        "TIMESTAMP_NTZ '2024-01-15' + make_dt_interval(0, 4 * int(id)) AS received_at"
    )
    orders_df = spark.range(300).selectExpr(
        "id AS seq", received_at_sql, "1L AS order_id", "'A' AS state"
    )
    payments_df = orders_df.selectExpr("*", "seq AS cashin_id", "1D AS amount")
    replay(
        [orders_df, payments_df],
        partial(matching.match_payments, rows_per_salt=20),
        str(tmp_path),
        n_deliveries=2,
    )
    pairs_df = matching.read_stored_pairs(spark, str(tmp_path))
    expected = [
        (order, payment)
        for order in range(300)
        for payment in range(order, min(order + 181, 300))
    ]
    assert sorted(collect_rows(pairs_df.select("order_seq", "cashin_seq"))) == expected
    assert (
        max(
            n_pairs
            for _, n_pairs in collect_rows(pairs_df.groupBy(input_file_name()).count())
        )
        < len(expected) / 6
    )


def test_ingest_quarantines_failures_and_ignores_uncommitted_files(
    spark, tmp_path, deliver
):
    responses_df = responses(
        spark,
        make_response("order", [{"id": 1}]),
        make_response("order", "", status=500),
    )
    deliver(jobs.ingest_responses, responses_df.filter("response_id = 0"))
    committed_file = next(tmp_path.glob("table/part=records/*.parquet"))
    committed_file.with_name("unfinished.parquet").write_bytes(
        committed_file.read_bytes()
    )
    deliver(jobs.ingest_responses, responses_df.filter("response_id = 1"))

    landing = jobs.read_stored_landing(spark, str(tmp_path))
    assert landing.records().count() == 1
    assert collect_rows(landing.rejected().select("reason")) == [("HTTP status 500",)]


def test_replay_resumes_after_crash_without_duplicates(spark, tmp_path):
    responses_df = responses(
        spark, *(make_response("order", [{"id": record_id}]) for record_id in range(6))
    )
    run_replay = partial(
        replay, path=str(tmp_path), order="response_id", n_deliveries=2
    )
    with pytest.raises(ZeroDivisionError):
        run_replay([responses_df.filter("response_id < 4")], lambda *_: 1 / 0)
    for n_responses in (4, 4, 6):
        run_replay(
            [responses_df.filter(f"response_id < {n_responses}")], jobs.ingest_responses
        )
        assert_same_rows(
            jobs.read_stored_landing(spark, str(tmp_path)).records().select("seq"),
            zip(range(n_responses)),
        )


def test_state_store_uses_configured_partition_count_for_small_first_batch(
    spark, tmp_path
):
    replay(
        [responses(spark, make_response("order", []))],
        jobs.feed_health,
        str(tmp_path),
        order="response_id",
    )
    n_state_partitions = len(list(tmp_path.glob("checkpoint/state/0/[0-9]*")))
    assert n_state_partitions == int(spark.conf.get("spark.sql.shuffle.partitions"))
