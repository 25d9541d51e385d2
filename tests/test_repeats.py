"""Tests for duplicate detection jobs: equality semantics and shuffle volume."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import array, expr, lit, posexplode

from feedloom.bounded import create_small_df
from feedloom.operators.records import (
    dedup_records,
    log_arrival_order,
    parse_log_records,
)
from feedloom.quality.deliveries import replay_conflicts
from feedloom.queries import records as jobs
from feedloom.sources.landed import read_log
from tests.support import (
    assert_same_rows,
    records,
    collect_rows,
    measure_shuffle_writes,
    write_log,
)

ORDERS_SCHEMA = "seq bigint, order_id bigint, state string, total_amount double, products array<struct<price: double>>"


def find_order_conflicts(orders):
    return replay_conflicts(orders, "order_id", ["total_amount", "products"])


def build_lines_expr(n_lines):
    return f"transform(sequence(1, {n_lines}), n -> struct(string(n) AS code))"


def test_conflict_shuffle_size_is_independent_of_order_line_count(spark):
    headers_df = spark.range(200).selectExpr(
        "id", "id AS seq", "id DIV 2 AS order_id", "'A' AS state", "1D AS total_amount"
    )
    small_metrics, large_metrics = (
        measure_shuffle_writes(
            find_order_conflicts(
                headers_df.withColumn("products", expr(build_lines_expr(n)))
            )
        )
        for n in (1, 100)
    )
    assert 0 < large_metrics.bytes == small_metrics.bytes


def test_duplicate_orders_are_aggregated_before_shuffle(spark):
    order_exprs = (
        "7 AS order_id",
        "'A' AS state",
        "1D AS total_amount",
        "array(1) AS products",
    )
    assert (
        0
        < measure_shuffle_writes(
            find_order_conflicts(
                spark.range(0, 10_000, 1, 4).selectExpr("id AS seq", *order_exprs)
            )
        ).rows
        <= 5
    )


def test_conflict_detection_handles_null_empty_and_duplicate_rows(spark):
    products = [{"price": 1.0}]
    rows = [
        *[
            (1, None, "A", 1.0, products),
            (2, None, "A", 1.0, products),
            (3, 1, "A", 1.0, products),
        ],
        *[(4, 2, None, None, None), (4, 2, None, None, None)],
        *[(5, 3, "A", 1.0, None), (6, 3, "A", 1.0, [])],
        *[
            (7, 4, "A", 1.0, products),
            (8, 4, "A", 2.0, products),
            (9, 4, "A", 1.0, products),
        ],
        *[(10, 5, None, 1.0, products), (11, 5, "a", 1.0, products)],
        *[(12, 6, "A", 1.0, products), (13, 6, "", 1.0, products)],
    ]
    expected = [
        (2, 2, 1, 4, 4, None, None, "none"),
        (3, 2, 2, 5, 6, "A", "A", "stale"),
        (4, 3, 2, 7, 9, "A", "A", "none"),
        (5, 2, 2, 10, 11, None, "a", "lost"),
        (6, 2, 2, 12, 13, "A", "", "not_retired"),
    ]
    assert_same_rows(
        find_order_conflicts(create_small_df(spark, rows, ORDERS_SCHEMA)), expected
    )
    assert (
        collect_rows(find_order_conflicts(create_small_df(spark, [], ORDERS_SCHEMA)))
        == []
    )


# Edge cases for value equality. The invalid UTF-8 bytes are synthetic test data.
EQUALITY_EDGE_CASES = {
    "numbers": [
        "0D",
        "double('-0')",
        "0.05D",
        "-0.05D",
        "0.3D",
        "0.1D + 0.2D",
        "double('NaN')",
        "sqrt(-1)",
        "NULL",
    ],
    "nested zeros": [
        "array(struct(array(0D), 0F))",
        "array(struct(array(double('-0')), float('-0')))",
    ],
    "texts": [
        "'-0.0'",
        "'0.0'",
        "'a'",
        "'A'",
        "'a '",
        "''",
        "'null'",
        "NULL",
        "string(X'FE')",
        "string(X'FF')",
    ],
    "lists": [
        "array('a', 'b')",
        "array('b', 'a')",
        "array('a, b')",
        "array('ab', '')",
        "array('ab', NULL)",
    ],
    "gaps": [
        "NULL",
        "array()",
        "array(NULL)",
        "array(NULL, NULL)",
        "array(struct(int(NULL)))",
    ],
    "fields": [
        "struct(1, int(NULL))",
        "struct(int(NULL), 1)",
        "struct(1, 11)",
        "struct(11, 1)",
    ],
    "maps": ["map('a', 1, 'b', 2)", "map('b', 2, 'a', 1)", "map('a', 2, 'b', 1)"],
    "times": [
        "array(timestamp'2026-06-01 00:00:00.000001')",
        "array(timestamp'2026-06-01 00:00:00.000002')",
    ],
    "collated": ["'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE"],
}


@pytest.mark.parametrize("kind", EQUALITY_EDGE_CASES)
def test_version_count_matches_distinct_value_count(spark, kind):
    values = posexplode(array(*map(expr, EQUALITY_EDGE_CASES[kind] * 2))).alias(
        "seq", "value"
    )
    duplicates_df = spark.range(1).select("id", lit("A").alias("state"), values)
    n_versions = replay_conflicts(duplicates_df, "id", ["value"]).first().n_versions
    assert n_versions == duplicates_df.groupBy("value").count().count()


def test_dedup_uses_32_byte_shuffle_key(spark):
    metrics = measure_shuffle_writes(
        dedup_records(records(spark, *({"id": n} for n in range(100)))).select("entity")
    )
    # Each row has four 8-byte words besides the key: the null bitmap, two column slots and the entity name.
    assert (metrics.rows, metrics.bytes) == (100, 100 * (4 * 8 + 32))


def test_log_dedup_shuffles_single_numeric_sort_key(spark, tmp_path):
    write_log(spark, tmp_path, *({"id": n} for n in range(100)))
    repartition_bytes = measure_shuffle_writes(
        read_log(spark, str(tmp_path)).select("seq", "entity", "payload")
    ).bytes
    aggregation_bytes = (
        measure_shuffle_writes(jobs.dedup_records(spark, str(tmp_path))).bytes
        - repartition_bytes
    )
    # Each row gains the digest and five 8-byte words: its slot, two aggregates and the sort keys for seq and payload.
    assert aggregation_bytes == repartition_bytes + 100 * (32 + 5 * 8)


def test_duplicate_records_are_aggregated_before_shuffle(spark):
    log_df = spark.range(0, 10_000, 1, 4).selectExpr(
        "id AS seq", "'thing' AS entity", "'{}' AS payload"
    )
    for arrival_order in (None, log_arrival_order()):
        assert (
            measure_shuffle_writes(
                dedup_records(parse_log_records(log_df), arrival_order).drop("record")
            ).rows
            == 4
        )


def test_records_within_response_are_ordered_by_position(spark):
    positions_df = create_small_df(
        spark, [(2, 0), (1, 5), (1, 3), (1, 4)], "seq bigint, position int"
    )
    duplicates_df = positions_df.selectExpr(
        "*", "'thing' AS entity", "parse_json('{}') AS record"
    )
    assert collect_rows(dedup_records(duplicates_df).drop("record")) == [
        (1, 3, "thing", 4, 2)
    ]


@pytest.mark.parametrize("as_log", [False, True])
def test_dedup_handles_null_empty_and_duplicate_rows(spark, as_log):
    def deduplicate(rows):
        log_df = create_small_df(
            spark, rows, "seq bigint, entity string, payload string"
        )
        deduped_df = dedup_records(
            parse_log_records(log_df), log_arrival_order() if as_log else None
        )
        return deduped_df.select("seq", "entity", "payload", "n_copies", "last_seq")

    # The truncated payload is synthetic test data.
    rows = [
        *[
            (2, "a", '{"y": null, "x": 7.0}'),
            (1, "a", '{"x":7,"y":null}'),
            (3, "a", '{"x":7}'),
            (4, "b", '{"x":7}'),
        ],
        *[(5, None, "{}"), (5, None, "{}"), (6, None, "{ }"), (None, "c", "{}")],
        *[(7, "a", None), (8, "a", ""), (9, "a", "[]"), (10, "a", '{"x":')],
        *[(-1, "d", "{}"), (None, "d", "{ }"), (11, "d", "{  }")],
    ]
    expected = [
        (1, "a", '{"x":7,"y":null}', 2, 2),
        (3, "a", '{"x":7}', 1, 3),
        (4, "b", '{"x":7}', 1, 4),
        (5, None, "{}", 3, 6),
        (None, "c", "{}", 1, None),
        (None, "d", "{ }", 3, 11),
    ]
    assert_same_rows(deduplicate(rows), expected)
    assert collect_rows(deduplicate([])) == []
