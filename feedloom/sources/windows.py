"""Date windows and request planning."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    date_add,
    date_format,
    datediff,
    expr,
    floor,
    from_json,
    inline,
    least,
    lit,
    struct,
    transform,
    when,
)

from feedloom.sources.registry import Entity

HISTORY_START = date(2023, 1, 1)
WINDOW_DAYS = 30
LOOKBACK_DAYS = 30
# The date format the service expects for window bounds.
REQUEST_DATE_FORMAT = "dd.MM.yyyy"


@dataclass(frozen=True)
class Period:
    """An inclusive date range split into windows of ``window_days`` days; the last is truncated at ``end``."""

    begin: date
    end: date
    window_days: int = WINDOW_DAYS

    def __post_init__(self) -> None:
        if self.window_days < 1:
            raise ValueError("a window must span at least one day")

    @classmethod
    def history(cls, as_of: date, window_days: int = WINDOW_DAYS) -> Period:
        return cls(HISTORY_START, as_of, window_days)

    @classmethod
    def lookback(
        cls, as_of: date, days: int = LOOKBACK_DAYS, window_days: int = WINDOW_DAYS
    ) -> Period:
        """Return the period covering ``as_of`` and the preceding ``days`` days."""
        return cls(as_of - timedelta(days), as_of, window_days)

    @property
    def n_days(self) -> int:
        return max((self.end - self.begin).days + 1, 0)

    @property
    def n_windows(self) -> int:
        return -(-self.n_days // self.window_days)

    @property
    def n_complete_windows(self) -> int:
        return self.n_days // self.window_days

    def window(self, window_no: Column) -> Column:
        """Return the given window as a ``(window_no, date_begin, date_end)`` struct."""
        date_begin = date_add(lit(self.begin), window_no * self.window_days)
        date_end = least(date_add(date_begin, self.window_days - 1), lit(self.end))
        return struct(
            window_no.alias("window_no"),
            date_begin.alias("date_begin"),
            date_end.alias("date_end"),
        )

    def windows(self) -> Column:
        """Return an array of all windows, which is empty if ``begin`` is after ``end``."""
        return transform(
            array_repeat(lit(0), self.n_windows),
            lambda _, window_no: self.window(window_no),
        )

    def contains(self, date_col: Column) -> Column:
        return date_col.between(self.begin, self.end)

    def window_of(self, date_col: Column) -> Column:
        """Return the window number for a date; negative for dates before the period."""
        return floor(datediff(date_col, lit(self.begin)) / self.window_days).cast("int")


def plan_requests(
    branches_df: DataFrame, entities: Sequence[Entity], period: Period
) -> DataFrame:
    """Build a run's requests: for each branch, one per window of a dated entity and one per snapshot entity.

    Adds ``entity_no``, ``entity``, ``endpoint``, ``window_no``, ``date_begin`` and ``date_end`` to the
    rows of ``branches_df``. Snapshot requests have window 0 and null dates.
    """
    entity_rows = [
        {
            "entity_no": entity_no,
            "entity": entity.name,
            "endpoint": entity.endpoint,
            "dated": entity.dated,
        }
        for entity_no, entity in enumerate(entities)
    ]
    registry = from_json(
        lit(json.dumps(entity_rows)),
        "array<struct<entity_no: int, entity: string, endpoint: string, dated: boolean>>",
    )
    snapshot_window = expr(
        "array(struct(0 AS window_no, date(NULL) AS date_begin, date(NULL) AS date_end))"
    )
    windows = when(col("dated"), period.windows()).otherwise(snapshot_window)
    # Repartition before exploding, since a few branches fan out into many requests.
    branches_df = branches_df.repartition(
        branches_df.sparkSession.sparkContext.defaultParallelism, "filial_id"
    )
    return (
        branches_df.select("*", inline(registry))
        .select("*", inline(windows))
        .drop("dated")
    )


def format_request_date(date_col: Column | str) -> Column:
    return date_format(date_col, REQUEST_DATE_FORMAT)
