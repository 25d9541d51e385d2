from __future__ import annotations

import json
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col, isnotnull, size, to_json, when

from feedloom.bounded import create_small_df
from feedloom.functions import json_values as J
from feedloom.functions.control import traverse_tree
from feedloom.functions.dates import truncate_to_hour, parse_timestamp
from feedloom.functions.names import (
    safe_folder_name,
    stored_name,
    stored_name_of,
    stored_root_name,
)
from feedloom.operators.cells import cell_array, explode_cells, explode_values
from tests.brute_force import flatten_cells
from tests.support import assert_same_rows, records, collect_rows


def evaluate(spark, build_expr, texts):
    """Evaluate a column expression and return a mapping from each input string to its result."""
    df = create_small_df(spark, zip(texts), "text string")
    return dict(
        collect_rows(df.select("text", build_expr(col("text")).alias("result")))
    )


def test_parse_value_requires_single_complete_json_value(spark):
    valid = ["null", " 0 ", '"x"', "[]", '{"a": [1, {"b": null}]}\n']
    # Deliberately malformed for this test.
    invalid = [
        None,
        "",
        " ",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        "1,2",
        "[1]]",
        "{'a': 1}",
        "NaN",
        "01",
    ]
    actual = evaluate(
        spark, lambda text: isnotnull(J.parse_value(text)), valid + invalid
    )
    assert actual == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_json_types_are_detected_without_coercion(spark):
    expected_types = {
        "7": "integer",
        str(2**63 - 1): "integer",
        str(2**63): "number",
        "7.0": "number",
        "7e0": "number",
        '"7"': "string",
        '"[1]"': "string",
        "false": "boolean",
        "[]": "array",
        "{}": "object",
        "null": None,
    }
    assert (
        evaluate(spark, lambda text: J.json_type(J.parse_value(text)), expected_types)
        == expected_types
    )


def test_equality_keys_match_iff_json_values_are_equal(spark):
    groups = [
        ["100", "100.0", "1e2", "1.00E+2"],
        ['"100"', '"\\u0031\\u00300"'],
        ["0", "-0.0", "-0e0"],
        ["0.00000015", "1.5e-7"],
        [str(2**53)],
        [str(2**53 + 1)],
        ["true"],
        ['"true"'],
        ['{"a": 1e1, "b": [2.50]}', '{"b":[2.5],"a":10}'],
        ['{"a": 10, "b": [2.5], "c": null}'],
        ['["1.0,", 1e0]', '["1.0,", 1]'],
        ['["1,", 1]'],
    ]
    key_by_text = evaluate(
        spark, lambda text: J.equality_key(J.parse_value(text)), sum(groups, ["null"])
    )
    keys_per_group = [{key_by_text[text] for text in group} for group in groups]
    assert all(len(keys) == 1 for keys in keys_per_group)
    assert len(set.union(*keys_per_group)) == len(groups)
    assert key_by_text["null"] is None


def test_date_parsing_is_strict_and_day_first(spark):
    valid = {
        "05.03.2024": datetime(2024, 3, 5),
        "25.3.2024 7:05": datetime(2024, 3, 25, 7, 5),
        "10.03.2024 02:30:59": datetime(2024, 3, 10, 2, 30, 59),
        "2024-02-29": datetime(2024, 2, 29),
        "2024-03-05T07:05:09": datetime(2024, 3, 5, 7, 5, 9),
    }
    invalid = [
        "31.02.2024",
        "05.03.24",
        "05/03/2024",
        " 05.03.2024",
        "05.03.2024\n",
        "2024-3-5",
        "",
        None,
    ]
    invalid += [
        "2024-03-05 07:05",
        "05.03.2024 24:00",
        "05.03.2024 7:05:60",
        "01.01.0000",
        "٠٥.٠٣.٢٠٢٤",
    ]
    assert evaluate(
        spark, parse_timestamp, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_hour_in_session_timezone_dst_gap_is_preserved(spark):
    actual = evaluate(
        spark,
        lambda text: truncate_to_hour(parse_timestamp(text)),
        ["10.03.2024 02:30"],
    )
    assert list(actual.values()) == [datetime(2024, 3, 10, 2)]


def test_stored_names_match_in_python_and_spark(spark):
    names = [
        "Total Amount",
        "a-b",
        "c.d",
        " x  y ",
        "İ.ΑΣ",
        "Ünï/code",
        "already_stored",
    ]
    assert list(map(stored_name, names[:4])) == ["total_amount", "a_b", "c_d", "_x__y_"]
    assert evaluate(spark, stored_name_of, names) == {
        name: stored_name(name) for name in names
    }


def test_reserved_root_table_names_are_pluralized():
    assert list(map(stored_root_name, ["order", "Group", "user", "return"])) == [
        "orders",
        "groups",
        "users",
        "return",
    ]


@given(st.text(), st.text())
def test_folder_names_are_safe_and_distinct(first, second):
    assert safe_folder_name(first) and not set(safe_folder_name(first)) & set(
        "/\\.*?[]{}:"
    )
    assert (safe_folder_name(first) == safe_folder_name(second)) == (first == second)


NAMES = st.sampled_from(["a", "A", "b c", 'q"', "", "ж"])
VALUES = st.recursive(
    st.none() | st.integers(-5, 5) | st.sampled_from(["", "{}"]),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(NAMES, children, max_size=3),
    max_leaves=12,
)


@settings(max_examples=5, deadline=None, database=None)
@given(values=st.lists(st.dictionaries(NAMES, VALUES), min_size=10, max_size=20))
def test_explode_cells_matches_recursive_reference(spark, values):
    cells_df = explode_cells(records(spark, *values), "seq").withColumn(
        "value", to_json("value")
    )
    rows = collect_rows(cells_df)
    actual = {
        (seq, name): json.loads(value)
        for seq, name, value, _ in rows
        if name is not None
    }
    assert actual == {
        (seq, name): cell
        for seq, value in enumerate(values)
        for name, cell in flatten_cells(value).items()
    }
    assert sorted(seq for seq, *_, is_record_start in rows if is_record_start) == list(
        range(len(values))
    )


@pytest.mark.parametrize("depth", [1, 3, 4, 5, 6, 200])
def test_flattening_handles_deeply_nested_records(spark, depth):
    nested_df = records(spark, '{"a":' * depth + "[7]" + "}" * depth)
    name = ".".join("a" * depth)
    assert collect_rows(explode_cells(nested_df).select("column_name")) == [(name,)]
    assert collect_rows(nested_df.select(cell_array()["key"].alias("names"))) == [
        ([name],)
    ]
    objects = [(["a"] * level, "object") for level in range(depth)]
    assert_same_rows(
        explode_values(nested_df),
        [*objects, (["a"] * depth, "array"), (["a"] * depth + [None], "integer")],
    )


def test_traverse_tree_raises_instead_of_truncating_beyond_max_depth(spark):
    def count_chain_nodes(length):
        nodes = traverse_tree(
            array(col("id")), lambda node: when(node + 1 < length, array(node + 1))
        )
        return spark.range(1).select(size(nodes)).first()[0]

    assert count_chain_nodes(1_024) == 1_024
    with pytest.raises(PySparkException, match="more than 1,024 levels"):
        count_chain_nodes(1_025)
