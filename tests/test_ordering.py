"""Tests for order-dependent operators on skewed input, where one hot key has a third of the rows."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from feedloom.bounded import create_small_df
from feedloom.operators import ordinals
from feedloom.operators.asof import lookup_as_of
from feedloom.operators.dedup import keep_first, keep_last
from feedloom.operators.tables import cap_rows
from tests.brute_force import group_by
from tests.support import assert_same_rows, get_executed_plan, collect_rows

# Dense, sparse and extreme sequence numbers, some indistinguishable at double precision.
SEQS = sorted(
    [
        -(2**63),
        *range(-50, 6_000),
        *range(10**12, 10**15, 10**12),
        *range(2**62, 2**62 + 2_000),
        2**63 - 1,
    ]
)
ROWS = [
    (seq, "hot" if index % 3 == 0 else f"key {index % 50}")
    for index, seq in enumerate(SEQS)
]
ROWS_BY_KEY = group_by(ROWS, lambda row: row[1])


@pytest.fixture(scope="module")
def table(spark):
    return create_small_df(
        spark, random.Random(0).sample(ROWS, len(ROWS)), "seq bigint, entity string"
    ).repartition(7)


def test_ordinals_are_contiguous_across_partitions(table):
    numbered_df = ordinals.with_ordinal(table, "number")
    assert_same_rows(numbered_df, [(*row, ordinal) for ordinal, row in enumerate(ROWS)])
    assert "SinglePartition" not in get_executed_plan(numbered_df)


def test_order_ranges_are_balanced_despite_outliers(table):
    range_sizes = ordinals.count_rows_per_range(ordinals.with_order_range(table, "seq"))
    assert max(range_sizes.values()) < len(ROWS) / 4


def test_ordinals_restart_for_each_entity(table):
    expected = [
        (*row, ordinal)
        for rows in ROWS_BY_KEY.values()
        for ordinal, row in enumerate(rows)
    ]
    assert_same_rows(
        ordinals.with_ordinal_per_entity(table, "number").select(
            "seq", "entity", "number"
        ),
        expected,
    )


def test_with_ordinal_handles_empty_input(table):
    assert collect_rows(ordinals.with_ordinal(table.limit(0), "number")) == []


def test_first_sort_column_must_be_numeric(table):
    with pytest.raises(TypeError, match="entity"):
        ordinals.with_ordinal(table, "number", ["entity"])


def test_previous_value_crosses_range_boundaries(table):
    expected = [
        (*row, rows[i - 1][0] if i else None)
        for rows in ROWS_BY_KEY.values()
        for i, row in enumerate(rows)
    ]
    assert_same_rows(
        ordinals.with_previous_value(table, "previous", ["entity"]), expected
    )


@pytest.mark.parametrize("limit", [0, 1, 4_321, len(ROWS) - 1, len(ROWS)])
def test_cap_rows_keeps_earliest_rows_and_warns_on_truncation(table, limit, caplog):
    is_truncated = limit < len(ROWS)
    assert_same_rows(
        cap_rows(table, limit),
        [(*row, len(ROWS), is_truncated) for row in ROWS[:limit]],
    )
    assert ("cut off" in caplog.text) == is_truncated


def test_distributed_limit_subdivides_large_boundary_range(table, monkeypatch):
    monkeypatch.setattr(ordinals, "_ROWS_PER_SORT", 100)
    assert_same_rows(ordinals.distributed_limit(table, 4_321), ROWS[:4_321])


def test_dedup_selects_one_row_per_key_before_shuffle(table):
    first_df = keep_first(table, ["entity"])
    last_df = keep_last(table, ["entity"])
    assert_same_rows(first_df, [rows[0] for rows in ROWS_BY_KEY.values()])
    assert_same_rows(last_df, [rows[-1] for rows in ROWS_BY_KEY.values()])
    assert "row_number(), 1, Partial" in get_executed_plan(first_df)


def test_as_of_lookup_uses_effective_date_and_breaks_ties_by_latest_version(spark):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(5)]
    changes = [
        (1, days[1], 1, "old"),
        (1, days[1], 2, "new"),
        (1, days[3], 0, None),
        (None, days[0], 0, "nobody's"),
    ]
    versions_df = create_small_df(
        spark,
        [*changes, (2, None, 0, "never")],
        "key int, day date, seq int, value string",
    )
    lookups_df = create_small_df(
        spark,
        [(key, d) for key in (1, 1, 2, None) for d in (*days, None)],
        "key int, day date",
    )
    expected = [
        (1, days[1], "new"),
        (1, days[2], "new"),
        (1, days[3], None),
        (1, days[4], None),
    ]
    assert_same_rows(
        lookup_as_of(lookups_df, versions_df, "key", "day", tie_break="seq"), expected
    )
