"""Tests for overly wide tables produced by JSON objects with dynamic keys. All records are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import to_json
from feedloom.queries.records import normalize_nested
from feedloom.sinks.folder import FolderDestination
from tests.support import assert_same_rows, records, write_log


def test_entity_with_distinct_column_per_record_preserves_all_rows_and_values(
    spark, tmp_path
):
    order_ids = range(21_000)
    products = [{"code": "p", "charges": [{"rate": 1}]}]
    orders = (
        {"order_id": n, "attrs": {str(n): n}, "products": products} for n in order_ids
    )
    write_log(spark, tmp_path, *orders, entity="order")
    expected_lines = [
        ("order", "order_products", n, 1, "order_id", str(n), 1) for n in order_ids
    ]
    expected_charges = [
        ("order", "order_products_charges", n, 2, "code", "p", 1) for n in order_ids
    ]
    assert_same_rows(
        normalize_nested(spark, str(tmp_path), str(tmp_path)),
        expected_lines + expected_charges,
    )

    family = FolderDestination(spark, f"{tmp_path}/families").family("orders")
    assert [df.count() for df in family.values()] == [len(order_ids)] * 3
    stored_df = family["orders"].select("order_id", to_json("__order_cells__"))
    assert_same_rows(stored_df, [(n, f'{{"attrs.{n}":{n}}}') for n in order_ids])
