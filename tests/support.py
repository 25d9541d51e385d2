"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import duckdb

from feedloom.bounded import create_small_df
from feedloom.operators.records import parse_log_records
from feedloom.session import session_settings
from feedloom.sources.landed import SCHEMAS
from feedloom.sources.responses import RESPONSE_SCHEMA


def collect_rows(df):
    """Collect a DataFrame's rows as plain tuples, with structs as dicts."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return list(zip(*columns, strict=True))


def _sort_key(row):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_reprs,
        [round(value, 5) for value in row if isinstance(value, float)],
        repr(row),
    )


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a float tolerance for differences in summation order."""
    actual = sorted(
        actual if isinstance(actual, list) else collect_rows(actual), key=_sort_key
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(sql, data_dir):
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_writes(df):
    """Execute a DataFrame and return the total ``rows`` and uncompressed ``bytes`` written by its shuffles."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    total = SimpleNamespace(rows=0, bytes=0)
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            total.rows += node.metrics().apply("shuffleRecordsWritten").value()
            total.bytes += node.metrics().apply("dataSize").value()
    return total


def _to_json_text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


def records(spark, *payloads, entity="thing"):
    """Build parsed records from JSON strings or JSON-serializable values, numbered in argument order."""
    rows = [
        (seq, entity, _to_json_text(payload)) for seq, payload in enumerate(payloads)
    ]
    return parse_log_records(
        create_small_df(spark, rows, "seq bigint, entity string, payload string")
    )


def write_log(spark, landing_dir, *payloads, entity="thing"):
    """Append records to the log of a landing zone."""
    rows = [
        (seq, datetime(2026, 6, 1), 1, entity, _to_json_text(payload))
        for seq, payload in enumerate(payloads)
    ]
    create_small_df(spark, rows, SCHEMAS["feed_records"]).write.mode("append").parquet(
        f"{landing_dir}/feed_records.parquet"
    )


def make_records_with_unique_fields():
    """Build 1,000 records with 200,000 nested field names that each occur once."""
    return [
        {"id": n, "attrs": {f"a{n}_{index}": 1 for index in range(200)}}
        for n in range(1_000)
    ]


def make_response(
    entity,
    body,
    status=200,
    error=None,
    run_mode="full",
    begin=date(2023, 1, 1),
    retry_of=None,
):
    return (
        entity,
        1,
        begin,
        begin,
        datetime(2026, 6, 1),
        run_mode,
        retry_of,
        status,
        error,
        _to_json_text(body),
    )


def responses(spark, *rows):
    """Build a DataFrame from :func:`make_response` rows, numbered from 0."""
    return create_small_df(
        spark, [(index, *row) for index, row in enumerate(rows)], RESPONSE_SCHEMA
    )
