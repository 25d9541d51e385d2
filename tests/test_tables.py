"""Tests for the cleaning and nesting operators on typed tables."""

from __future__ import annotations

from datetime import datetime

import pytest

from feedloom.bounded import create_small_df
from feedloom.errors import NameCollisionError
from feedloom.operators import tables
from feedloom.operators.nesting import nest_children, split_table
from feedloom.plans.transform import transform_table
from feedloom.queries.sql import expand_sql
from feedloom.queries.tables import clean_typed_table
from feedloom.rules import Rules
from tests.support import assert_same_rows, collect_rows, run_sql


def test_flatten_structs_preserves_special_characters_in_names(spark):
    df = spark.sql(
        "SELECT named_struct('b.c', named_struct('`d', 1), 'e', array(2)) AS `a b`, 3 AS `x.y`"
    )
    flat_df = tables.flatten_structs(df)
    assert flat_df.columns == ["a b.b.c.`d", "a b.e", "x.y"]
    assert collect_rows(tables.drop_arrays(flat_df)) == [(1, 3)]


@pytest.mark.parametrize(
    ("states", "kept"),
    [
        (["A", "a", "P", None, " A", "А"], ["A", "a"]),
        (["P", None], ["P", None]),
        ([], []),
    ],
)
def test_filter_active_applies_only_when_an_active_row_exists(spark, states, kept):
    assert_same_rows(
        tables.filter_active(create_small_df(spark, zip(states), "state string")),
        zip(kept),
    )


def test_state_column_name_is_case_sensitive(spark):
    assert (
        tables.filter_active(create_small_df(spark, zip("AP"), "State string")).count()
        == 2
    )


def test_drops_columns_at_exactly_99_percent_null(spark):
    df = spark.range(100).selectExpr(
        "if(id < 1, id, NULL) AS `one.filled`",
        "if(id < 2, id, NULL) AS two_filled",
        "'' AS empty_text",
        "double('NaN') AS not_a_number",
        "parse_json('null') AS json_null",
    )
    assert tables.drop_sparse_columns(df).columns == ["two_filled", "empty_text"]
    assert tables.drop_sparse_columns(df.limit(0)).columns == df.columns


def test_date_columns_are_inferred_by_name_unless_configured(spark):
    df = spark.sql(
        "SELECT '05.03.2024' AS `due.Date`, 'x' AS updated_by, '05.03.2024' AS created_on, 7 AS date_no"
    )
    assert collect_rows(tables.coerce_dates(df)) == [
        (datetime(2024, 3, 5), None, "05.03.2024", 7)
    ]
    rules = Rules(date_columns=("created_on",))
    assert collect_rows(tables.coerce_dates(df, rules)) == [
        ("05.03.2024", "x", datetime(2024, 3, 5), 7)
    ]


def test_dedup_last_deduplicates_by_id_but_not_by_code(spark):
    rows = [(1, 7), (2, 7), (3, None), (4, None)]
    assert_same_rows(
        tables.dedup_last(create_small_df(spark, rows, "seq int, id int"), "thing"),
        [(2, 7), (4, None)],
    )
    assert_same_rows(
        tables.dedup_last(create_small_df(spark, rows, "seq int, code int"), "thing"),
        rows,
    )


def test_name_collision_raises_error_listing_conflicting_columns(spark):
    with pytest.raises(NameCollisionError, match=r"'a\.b', 'A_b'"):
        tables.normalize_columns(spark.sql("SELECT 1 AS `a.b`, 2 AS A_b, 3 AS c"))


def test_objects_are_serialized_to_json_and_other_values_are_preserved(spark):
    df = spark.sql(
        """SELECT named_struct('city', 'Тошкент', 'zip', int(NULL)), map('k', 1), array(1),
                  parse_json('{"a": null}'), parse_json('"plain"'), parse_json('null')"""
    ).toDF(*"abcdef")
    expected = (
        '{"city":"Тошкент","zip":null}',
        '{"k":1}',
        [1],
        '{"a":null}',
        "plain",
        None,
    )
    assert collect_rows(tables.objects_to_json(df)) == [expected]


def test_batches_are_unioned_by_column_name(spark):
    first_df = spark.sql("SELECT 1 AS id, 'L' AS legacy")
    second_df = spark.sql("SELECT 'Z' AS zone, 2 AS id")
    assert_same_rows(
        tables.union_batches([first_df, second_df]), [(1, "L", None), (2, None, "Z")]
    )


BOX_SCHEMA = "seq int, tags array<string>, items array<struct<name: string, size: struct<w: int>>>"
BOX_ROWS = [
    (9, ["t", None], [{"name": "b"}, None, {"name": "a", "size": {"w": 2}}]),
    (5, None, None),
]


def test_children_reference_keyless_parent_by_row_ordinal(spark):
    family = split_table(create_small_df(spark, BOX_ROWS, BOX_SCHEMA), "box")
    assert {name: df.columns for name, df in family.items()} == {
        "box": ["seq", "__box_row_uid__"],
        "box_items": ["box_row_id", "name", "size.w", "__box_items_row_uid__"],
    }
    assert_same_rows(family["box"], [(5, 0), (9, 1)])
    assert_same_rows(family["box_items"], [(1, "b", None, 0), (1, "a", 2, 1)])

    nested_df = nest_children(
        family["box"], "box", "__box_row_uid__", family["box_items"], "items"
    )
    assert_same_rows(nested_df.select("seq", "items.name"), [(5, []), (9, ["b", "a"])])


def test_scalar_arrays_are_kept_when_enabled(spark):
    family = split_table(
        create_small_df(spark, BOX_ROWS, BOX_SCHEMA),
        "box",
        rules=Rules(keep_scalar_arrays=True),
    )
    assert collect_rows(family["box_tags"]) == [(1, "t", 0)]


def test_cleaning_steps_apply_in_order_to_root_table_only(spark):
    schema = "seq int, id int, state string, due_date string, lines array<struct<state: string, ship_date: string>>"
    line = {"state": "P", "ship_date": "06.03.2024"}
    rows = [
        (1, 7, "A", "01.01.2024", []),
        (2, 7, "A", "05.03.2024", [line, line]),
        (3, 7, "P", None, [line]),
    ]
    family = transform_table(create_small_df(spark, rows, schema), "deal")
    assert collect_rows(family["deal"]) == [(2, 7, "A", datetime(2024, 3, 5))]
    assert_same_rows(
        family["deal_lines"], [(7, "P", "06.03.2024", 0), (7, "P", "06.03.2024", 1)]
    )


def test_clean_typed_table_returns_latest_active_orders_with_parsed_dates(
    spark, small_dir
):
    latest_active_sql = """
        SELECT seq, order_id, date_text(o.order_date) AS order_date, date_text(o.delivery_date) AS delivery_date,
            updated_by, customer.address.city AS customer_address_city
        FROM order_records o WHERE state IN ('A', 'a')
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1"""
    columns, expected_rows = run_sql(expand_sql(latest_active_sql), small_dir)
    cleaned_df = clean_typed_table(spark, small_dir)
    assert_same_rows(cleaned_df.select(*columns), expected_rows)
    assert not {"note", "tags", "products"} & set(cleaned_df.columns)
