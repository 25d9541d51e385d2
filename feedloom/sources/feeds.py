"""Response sources for a sync: the live service or a previously landed run."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from feedloom.bounded import create_small_df
from feedloom.operators.ordinals import with_ordinal
from feedloom.sources.http import Service, fetch
from feedloom.sources.registry import Entity, is_entity_in
from feedloom.sources.windows import Period, plan_requests

log = logging.getLogger(__name__)

FULL = "full"
LOOKBACK = "lookback"
RETRY = "retry"


class Feed(Protocol):
    def responses(
        self, entities: Sequence[Entity], period: Period, run_mode: str
    ) -> DataFrame:
        """Return the responses for one run over ``period``. ``run_mode`` is full, lookback or retry."""


@dataclass(frozen=True)
class LandedFeed:
    """A feed backed by a table of previously fetched responses. The period was fixed at fetch time."""

    table: DataFrame

    def responses(
        self, entities: Sequence[Entity], period: Period, run_mode: str
    ) -> DataFrame:
        return filter_run_responses(self.table, entities, run_mode)


@dataclass(frozen=True)
class LiveFeed:
    """A feed that calls the service for each ``filial_id`` in ``branches``. Each run lands in a new directory."""

    service: Service
    branches: DataFrame
    landing_dir: str

    def responses(
        self, entities: Sequence[Entity], period: Period, run_mode: str
    ) -> DataFrame:
        requests_df = plan_requests(self.branches, entities, period).withColumn(
            "retry_of", lit(None).cast("bigint")
        )
        return self._fetch(
            requests_df, ["window_no", "entity_no", "filial_id"], run_mode
        )

    def retries(self, requests_df: DataFrame, entities: Sequence[Entity]) -> DataFrame:
        """Retry individual requests, each specified by its entity, branch, dates and ``retry_of``."""
        endpoint_rows = [(entity.name, entity.endpoint) for entity in entities]
        endpoints_df = create_small_df(
            requests_df.sparkSession, endpoint_rows, "entity string, endpoint string"
        )
        return self._fetch(
            requests_df.join(broadcast(endpoints_df), "entity"), ["retry_of"], RETRY
        )

    def _fetch(
        self, requests_df: DataFrame, order: Sequence[str], run_mode: str
    ) -> DataFrame:
        """Fetch responses with IDs assigned in plan order, so arrival order doesn't depend on task timing.

        IDs are offset by the current time in microseconds, so each run sorts after all earlier runs.
        """
        id_offset = time.time_ns() // 1_000
        path = f"{self.landing_dir}/{id_offset}-{run_mode}"
        log.info("landing the responses in %s", path)
        numbered_df = with_ordinal(requests_df, "response_id", order).withColumns(
            {"response_id": col("response_id") + id_offset, "run_mode": lit(run_mode)}
        )
        return fetch(numbered_df, self.service, path)


def filter_run_responses(
    responses_df: DataFrame, entities: Sequence[Entity], run_mode: str = FULL
) -> DataFrame:
    """Filter landed responses to the given entities and run mode."""
    return responses_df.filter((col("run_mode") == run_mode) & is_entity_in(entities))
