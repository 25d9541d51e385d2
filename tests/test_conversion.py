"""Tests for visit-to-order conversion: matching rules and shuffle volume."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from feedloom.bounded import create_small_df
from feedloom.reports.sales import visit_conversion
from tests.support import assert_same_rows, collect_rows, measure_shuffle_writes

VISIT_SCHEMA = "agent_code string, person_id bigint, visit_date string, steps array<struct<kind: string>>"
ORDER_SCHEMA = (
    "seq bigint, order_id bigint, person_id bigint, state string, order_date string"
)


def run_visit_conversion(spark, visits, orders, **options):
    dfs = create_small_df(spark, visits, VISIT_SCHEMA), create_small_df(
        spark, orders, ORDER_SCHEMA
    )
    return visit_conversion(*(df.coalesce(4) for df in dfs), **options)


def make_orders(person_ids):
    return [
        (n, n, person_id, "A", "2024-03-15") for n, person_id in enumerate(person_ids)
    ]


def test_shuffle_size_is_independent_of_visit_step_count(spark):
    def measure_shuffle_bytes(n_steps):
        visits = [
            ("a", person, "2024-03-14", [{"kind": "photo"}] * n_steps)
            for person in range(100)
        ]
        return measure_shuffle_writes(
            run_visit_conversion(spark, visits, make_orders(range(100)))
        ).bytes

    assert 0 < measure_shuffle_bytes(100) == measure_shuffle_bytes(1)


def test_orders_are_not_shuffled_once_per_lookback_day(spark):
    visits = [("a", 1, "2024-03-14", [])]
    small_count, large_count = (
        measure_shuffle_writes(
            run_visit_conversion(spark, visits, make_orders(range(n)))
        ).rows
        for n in (100, 200)
    )
    # Each order is shuffled twice: once to deduplicate to its first delivery and once to match it with visits.
    assert large_count - small_count == 2 * 100


def test_customer_orders_and_duplicate_visits_are_aggregated_before_matching(spark):
    result = run_visit_conversion(
        spark, [("a", 7, "2024-03-14", [])] * 1_000, make_orders([7] * 1_000)
    )
    assert 1_000 < measure_shuffle_writes(result).rows < 1_050
    assert collect_rows(result) == [("a", "2024-03", 1, 1, 1)]


@pytest.mark.parametrize("days", [0, 3, 40])
def test_conversion_window_spans_month_and_year_boundaries(spark, days):
    calendar = [date(2023, 11, 15) + timedelta(n) for n in range(115)]
    order_dates = [day for day in calendar if day.day <= 4 or day.day >= 29]
    orders = [
        (person, person, person, "A", str(day))
        for person, day in enumerate(order_dates)
    ]
    cases = [
        (f"{person} on {day}", person, day)
        for person in range(len(order_dates))
        for day in calendar
    ]
    visits = [(agent, person, f"{day} 12:00:00", []) for agent, person, day in cases]
    expected = [
        (
            agent,
            f"{day:%Y-%m}",
            1,
            1,
            int(0 <= (order_dates[person] - day).days <= days),
        )
        for agent, person, day in cases
    ]
    assert_same_rows(run_visit_conversion(spark, visits, orders, days=days), expected)


def test_visits_are_deduplicated_only_when_date_string_and_steps_match(spark):
    photo = {"kind": "photo"}
    survey = {"kind": "survey"}
    step_variants = [
        None,
        [],
        [None],
        [{"kind": None}],
        [{"kind": ""}],
        [photo, survey],
        [survey, photo],
    ]
    date_strings = ["05.03.2024", "5.3.2024", "2024-03-05", "05.03.2024 10:00"]
    visits = [
        ("a", 1, date_string, steps)
        for date_string in date_strings
        for steps in step_variants
    ]
    orders = [(1, 1, 1, "A", "2024-03-08 23:59:59")]
    assert collect_rows(run_visit_conversion(spark, visits * 2, orders)) == [
        ("a", "2024-03", 28, 1, 28)
    ]


def test_conversion_handles_null_empty_and_duplicate_rows(spark):
    # The invalid dates are synthetic test data.
    visits = [
        *[
            (None, 1, "2024-03-05", []),
            ("undated", 1, None, []),
            ("undated", 1, "", []),
        ],
        *[
            ("undated", 1, "30.02.2024", []),
            ("nobody", None, "2024-03-05", None),
            ("nobody", None, "2024-03-05", None),
        ],
        *[(f"to {person}", person, "2024-03-05", []) for person in range(1, 7)],
    ]
    orders = [
        *[
            (1, 1, 1, "A", "2024-03-05"),
            (1, 1, 1, "A", "2024-03-05"),
            (2, 2, 1, "a", "2024-03-06"),
        ],
        *[(3, 3, None, "A", "2024-03-05"), (4, None, 2, "A", "2024-03-05")],
        *[(5, 4, 3, None, "2024-03-05"), (6, 4, 3, "A", "2024-03-05")],
        *[
            (7, 5, 4, "A", "35.02.2024"),
            (8, 5, 4, "A", "2024-03-05"),
            (9, 6, 4, "A", None),
        ],
        *[(11, 7, 5, "A", "2024-03-05"), (10, 7, 6, "A", "2024-03-05")],
    ]
    expected = [("nobody", "2024-03", 1, 0, 0)]
    expected += [
        (f"to {person}", "2024-03", 1, 1, int(person in (1, 6)))
        for person in range(1, 7)
    ]
    assert_same_rows(run_visit_conversion(spark, visits, orders), expected)
    assert_same_rows(
        run_visit_conversion(spark, visits, []), [(*row[:-1], 0) for row in expected]
    )
    assert collect_rows(run_visit_conversion(spark, [], orders)) == []
