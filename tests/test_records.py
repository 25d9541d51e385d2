"""Tests for building typed tables from schemaless records."""

from __future__ import annotations

import json
import logging
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import to_json
from pyspark.sql.types import StructType
from feedloom.operators.records import dedup_first, drop_sparse_columns
from feedloom.plans.transform import transform_records
from feedloom.quality.anomalies import anomaly_scores
from feedloom.queries import records as queries
from feedloom.queries.records import infer_records, normalize_nested, transform_entity
from feedloom.rules import Rules
from feedloom.session import map_concurrently
from feedloom.sinks.folder import FolderDestination
from feedloom.workspace import Scratch
from tests.brute_force import Expected, collect_column_values
from tests.support import assert_same_rows, records, collect_rows, write_log


def transform_payloads(spark, *payloads, **rules):
    return transform_records(records(spark, *payloads), Scratch(spark), Rules(**rules))[
        "thing"
    ]


def test_dedup_compares_keys_by_json_value_and_groups_null_keys(spark):
    input_df = records(spark, {"id": 1}, {"id": "1"}, '{"id": 1.0}', {"id": None}, {})
    assert_same_rows(
        dedup_first(input_df).select("seq", "n_copies"), [(0, 2), (1, 1), (3, 2)]
    )


def test_log_record_beyond_max_depth_raises_instead_of_being_dropped(spark):
    def make_nested_json(depth):
        return '{"a":' * depth + "1" + "}" * depth

    invalid_payloads = (
        make_nested_json(2_000)[:-1],
        f"[{make_nested_json(2_000)}]",
        None,
    )
    assert collect_rows(
        records(spark, make_nested_json(200), *invalid_payloads).select("seq")
    ) == [(0,)]
    for depth in (1_000, 2_000):
        with pytest.raises(SparkRuntimeException, match="record with seq 1 "):
            records(spark, {"id": 1}, make_nested_json(depth)).count()


def test_explicit_key_overrides_inferred_key(spark):
    input_df = records(spark, {"id": 1, "deal_id": 9}, {"id": 2, "deal_id": 9})
    assert dedup_first(input_df).count() == 1
    assert dedup_first(input_df, Rules(key="id")).count() == 2


def test_sparse_columns_are_dropped_and_reported(spark, caplog):
    caplog.set_level(logging.INFO, "feedloom")
    input_df = records(spark, {"a": {"b": 0, "rare": 1}}, *[{"a": {"b": 1}}] * 99)
    first_record_df = drop_sparse_columns(input_df).filter("seq = 0")
    assert collect_rows(first_record_df.select(to_json("record"), "lost_columns")) == [
        ('{"a.b":0}', ["a.rare"])
    ]
    assert "'a.rare', which is 99.0% null" in caplog.text


def test_duplicate_flattened_path_in_one_record_does_not_raise(spark):
    pruned_df = drop_sparse_columns(records(spark, {"a": {"b": 1}, "a.b": 1}))
    assert collect_rows(pruned_df.select(to_json("record"), "kept_columns")) == [
        ('{"a.b":1}', ["a.b"])
    ]


def test_infer_records_returns_one_column_per_leaf_field(spark, small_dir):
    orders = Expected(small_dir).logged["order"]
    table = infer_records(spark, small_dir)
    # A nullable object is still inferred as a struct, so only its leaf fields become columns.
    names = set(collect_column_values(orders))
    leaf_names = names - {name.rpartition(".")[0] for name in names}
    assert set(table.columns) == {"seq", *leaf_names}
    expected = [
        (r.seq, r.cells.get("order_id"), r.cells.get("customer.terms.priority"))
        for r in orders
    ]
    assert_same_rows(
        table.select("seq", "order_id", "`customer.terms.priority`"), expected
    )


def test_infer_records_reads_every_entity_despite_case_insensitive_name_collisions(
    spark, small_dir
):
    records_by_entity = Expected(small_dir).logged
    tables = map_concurrently(
        spark,
        lambda entity: infer_records(spark, small_dir, entity).toArrow(),
        records_by_entity,
    )
    assert [table.num_rows for table in tables] == list(
        map(len, records_by_entity.values())
    )


def test_colliding_names_are_disambiguated_on_read_and_write(spark, tmp_path):
    record = {
        "courier": {"name": "a", "Name": "b"},
        "courier_name": "c",
        "seq": 9,
        "Stops": [{"n": 1}],
        "stops": [{}],
    }
    write_log(spark, tmp_path, record, entity="order")
    assert collect_rows(infer_records(spark, str(tmp_path))) == [
        (0, '[{"n":1}]', "b", "a", "c", 9, "[{}]")
    ]
    for job in (transform_entity, normalize_nested):
        job(spark, str(tmp_path), f"{tmp_path}/{job.__name__}")
        family = FolderDestination(spark, f"{tmp_path}/{job.__name__}/families").family(
            "orders"
        )
        assert family["orders"].columns[:3] == [
            "courier_name",
            "courier_name_2",
            "courier_name_3",
        ]
        stored_rows = {name: collect_rows(table) for name, table in family.items()}
        assert stored_rows == {
            "orders": [("b", "a", "c", 9, 0)],
            "order_stops": [(1, 0, 0)],
            "order_stops_2": [(0, 0)],
        }


def test_rare_code_is_scored_as_anomalous_regardless_of_length(spark):
    scores = anomaly_scores(
        records(spark, {"code": "x" * 40 + "b"}, *[{"code": "x" * 40 + "a"}] * 40)
    )
    assert collect_rows(scores.filter("score > 0").select("seq")) == [(0,)]


def test_column_types_are_inferred_from_all_values(spark):
    root = transform_payloads(
        spark,
        {
            "big": 2**63 - 1,
            "n": 1,
            "mixed": 7,
            "flag": True,
            "due_date": "5.3.2024",
            "a": {"b": 1},
            "end_date": 1,
        },
        {
            "n": 2.5,
            "mixed": "x",
            "flag": {"odd": 1},
            "due_date": "soon",
            "a.b": 2,
            "end_date": "05.03.2024",
        },
    ).family.tables()["thing"]
    assert root.columns == [
        "a.b",
        "big",
        "due_date",
        "end_date",
        "flag",
        "flag.odd",
        "mixed",
        "n",
    ]
    assert_same_rows(
        root,
        [
            (1, 2**63 - 1, datetime(2024, 3, 5), "1", True, None, "7", 1.0),
            (2, None, None, "05.03.2024", None, 1, "x", 2.5),
        ],
    )


def test_only_object_elements_become_child_rows(spark):
    items = [
        [{"x": 1, "thing_row_id": "overwritten"}, 2, None, {}, [{"y": 1}]],
        [],
        None,
        "n/a",
    ]
    tables = transform_payloads(
        spark, *({"code": f"C{n}", "items": value} for n, value in enumerate(items))
    ).family.tables()
    assert {name: table.columns for name, table in tables.items()} == {
        "thing": ["code", "__thing_row_uid__"],
        "thing_items": [
            "x",
            "thing_row_id",
            "__thing_row_uid__",
            "__thing_items_row_uid__",
        ],
    }
    assert tables["thing"].count() == 4
    assert_same_rows(tables["thing_items"], [(1, "C0", 0, 0), (None, "C0", 0, 1)])


def test_keyless_root_retains_surrogate_key_referenced_by_children(spark):
    tables = transform_payloads(
        spark, {"n": 5, "in": {"list": []}}, {"n": 6, "in": {"list": [{"v": 1}]}}
    ).family.tables()
    assert_same_rows(tables["thing"], [(5, 0), (6, 1)])
    assert collect_rows(tables["thing_in.list"]) == [(1, 1, 0)]


def test_scalar_array_elements_are_kept_when_enabled(spark):
    family = transform_payloads(
        spark,
        {"id": 1, "tags": ["a", None, {"note": "b"}, [3]]},
        keep_scalar_arrays=True,
    ).family
    assert_same_rows(
        family.tables()["thing_tags"], [(None, "a", 1, 0), ("b", None, 1, 1)]
    )


def test_sparse_key_and_array_are_dropped_before_dedup_and_normalization(spark):
    rare_record = {"state": "A", "id": 1, "gifts": [{"n": 1}]}
    result = transform_payloads(
        spark,
        rare_record,
        *[{"state": "A"}] * 99,
        *[{**rare_record, "state": "P", "reason": "x"}] * 50,
    )
    assert result.cleaning.dropped == {"gifts": 99, "id": 99, "reason": 100}
    assert (result.n_inactive, result.n_duplicates) == (50, 0)
    assert {name: table.count() for name, table in result.family.tables().items()} == {
        "thing": 100
    }


def test_types_and_tables_are_inferred_after_deduplication(spark):
    tables = transform_payloads(
        spark, {"id": 1, "a_date": 5, "v": [{}]}, {"id": 1, "a_date": "2024-03-05"}
    ).family.tables()
    assert list(tables) == ["thing"]
    assert collect_rows(tables["thing"]) == [(datetime(2024, 3, 5), 1, None)]


def test_rules_load_from_json_settings_and_validate_declared_types():
    settings = {"key": "id", "date_columns": ["born"], "declared": {"id": "integer"}}
    assert Rules.from_settings(settings) == Rules(
        key="id", date_columns=("born",), declared=(("id", "integer"),)
    )
    with pytest.raises(ValueError, match="bigint"):
        Rules(declared=(("id", "bigint"),))
