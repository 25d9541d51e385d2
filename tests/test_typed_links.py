from __future__ import annotations

from feedloom.plans.transform import transform_table
from tests.support import assert_same_rows, collect_rows

SCHEMA = "seq bigint, id bigint, lines array<struct<code: string, n: int, fees: array<struct<rate: int>>>>"


def test_typed_children_join_to_correct_parent_with_null_and_duplicate_keys(spark):
    rows = [
        (0, None, [("a", 1, [(10,)])]),
        (1, 5, [("a", 2, [(20,), (21,)]), (None, 3, [(30,)])]),
    ]
    boxes_df, lines_df, fees_df = transform_table(
        spark.createDataFrame(rows, SCHEMA), "box"
    ).values()
    joined_df = boxes_df.join(lines_df, "__box_row_uid__").join(
        fees_df, "__box_lines_row_uid__"
    )
    assert_same_rows(
        collect_rows(
            joined_df.select("seq", "box_row_id", "n", "box_lines_row_id", "rate")
        ),
        [
            (0, None, 1, "a", 10),
            (1, 5, 2, "a", 20),
            (1, 5, 2, "a", 21),
            (1, 5, 3, None, 30),
        ],
    )


def test_unique_typed_key_is_the_only_join_key(spark):
    rows = [(0, 4, [("a", 1, [(10,)])]), (1, 5, [("b", 2, [(20,)])])]
    boxes_df, _, fees_df = transform_table(
        spark.createDataFrame(rows, SCHEMA), "box"
    ).values()
    assert boxes_df.columns == ["seq", "id"]
    assert sorted(fees_df.columns) == [
        "__box_lines_fees_row_uid__",
        "box_lines_row_id",
        "rate",
    ]
