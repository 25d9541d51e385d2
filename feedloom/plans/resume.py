"""Resumable extraction that can be interrupted at any point and restarted from its last checkpoint."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from feedloom.bounded import collect_bounded, broadcast_if_small
from feedloom.files import HadoopPath
from feedloom.operators.records import dedup_first
from feedloom.sinks.tables import write_table
from feedloom.sources.registry import Entity, is_entity_in
from feedloom.sources.responses import Landing

log = logging.getLogger(__name__)

_COMPLETION_MARKER = "_complete"


class RecordStore:
    """Stores the first record per key of every date-windowed entity, built in checkpointed steps::

        steps/00000001/     landing data: the records and response receipts for a group of windows
        records/00000004/   the deduplicated records of steps 1 to 4

    Receipts track progress. They are written together with the records, and a directory is committed
    only once it has a completion marker, so an interruption never loses or duplicates a response.

    Deduplication runs across all steps at the end, not per step: a later step can contain a record that
    arrived earlier, which can even change the entity's detected key.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = HadoopPath(spark, path)

    def extract(
        self,
        responses: DataFrame,
        entities: Sequence[Entity],
        stop_at: date | None = None,
        n_steps: int = 8,
    ) -> int:
        """Extract the responses not processed by an earlier run, and return the number extracted.

        Progress is checkpointed up to ``n_steps`` times, oldest windows first. If ``stop_at`` is set,
        only windows that start before that date are processed.
        """
        responses = responses.filter(is_entity_in(entities))
        receipts = self.landing().receipts()
        pending = responses.join(receipts, "response_id", "left_anti")
        pending_counts = dict(
            collect_bounded(pending.groupBy("date_begin").count(), "windows")
        )
        start_dates = sorted(
            pending_counts, key=lambda start_date: start_date or date.max
        )
        if stop_at:
            start_dates = [
                start_date
                for start_date in start_dates
                if start_date and start_date < stop_at
            ]

        step_size = max(1, -(-len(start_dates) // n_steps))
        for offset in range(0, len(start_dates), step_size):
            step_filter = _begins_on(start_dates[offset : offset + step_size])
            folder = self._step(self._n_steps() + 1)
            # Windows are processed in full, so this is empty unless a completed window has late-arriving responses.
            processed_ids = broadcast_if_small(
                receipts.filter(step_filter).select("response_id")
            )
            extract(
                responses.filter(step_filter).join(
                    processed_ids, "response_id", "left_anti"
                ),
                entities,
                str(folder),
            )
            (folder / _COMPLETION_MARKER).create_text("")
        if len(start_dates) == len(pending_counts):
            self._seal()
        n_extracted = sum(pending_counts[start_date] for start_date in start_dates)
        log.info(
            "extracted %d responses; %d are left",
            n_extracted,
            sum(pending_counts.values()) - n_extracted,
        )
        return n_extracted

    def landing(self) -> Landing:
        """Return all data extracted so far, including duplicates and failed responses."""
        step_dfs = [
            Landing.read(self.spark, str(self._step(n + 1))).rows
            for n in range(self._n_steps())
        ]
        return (
            Landing(reduce(DataFrame.union, step_dfs))
            if step_dfs
            else Landing.empty(self.spark)
        )

    def records(self) -> DataFrame:
        """Return the first record per key across all data extracted so far."""
        snapshot_path = self._sealed()
        if (snapshot_path / _COMPLETION_MARKER).exists():
            return self.spark.read.parquet(str(snapshot_path))
        return dedup_first(self.landing().records())

    def progress(self) -> DataFrame:
        """Count successful responses and their records before and after deduplication, per entity and window."""
        group_cols = ["entity", "date_begin"]
        landed = self.landing().receipts().filter(isnull("reason"))
        landed = landed.selectExpr(
            *group_cols, "1L AS n_responses", "n_records", "0L AS n_kept"
        )
        deduped = self.records().selectExpr(*group_cols, "0L", "0L", "1L")
        totals = (
            F.sum(name).alias(name) for name in ("n_responses", "n_records", "n_kept")
        )
        return landed.union(deduped).groupBy(*group_cols).agg(*totals)

    def _seal(self) -> None:
        snapshot_path = self._sealed()
        if not (snapshot_path / _COMPLETION_MARKER).exists():
            write_table(self.records(), str(snapshot_path))
            (snapshot_path / _COMPLETION_MARKER).create_text("")

    def _sealed(self) -> HadoopPath:
        return self.folder / "records" / f"{self._n_steps():08d}"

    def _step(self, step_number: int) -> HadoopPath:
        return self.folder / "steps" / f"{step_number:08d}"

    def _n_steps(self) -> int:
        n_completed = 0
        while (self._step(n_completed + 1) / _COMPLETION_MARKER).exists():
            n_completed += 1
        return n_completed


def _begins_on(start_dates: Sequence[date | None]) -> Column:
    date_begin = col("date_begin")
    matches_date = date_begin.isin(
        [start_date for start_date in start_dates if start_date]
    )
    return matches_date | isnull(date_begin) if None in start_dates else matches_date
