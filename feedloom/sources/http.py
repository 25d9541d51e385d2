"""Fetch feeds from the live service. The request plan is a DataFrame and the HTTP calls run on executors."""

from __future__ import annotations

import base64
import os
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.parse import urlencode

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct, when
from pyspark.sql.types import StructType

from feedloom.errors import ResourceUnavailableError, describe
from feedloom.sources.responses import RESPONSE_SCHEMA
from feedloom.sources.windows import format_request_date

USER_ENV_VAR = "FEEDLOOM_API_USER"
PASSWORD_ENV_VAR = "FEEDLOOM_API_PASSWORD"

_JSON_CONTENT_TYPE = "application/json"

Transport = Callable[[str, Mapping[str, str], float], tuple[int, str]]


def urllib_transport(
    url: str, headers: Mapping[str, str], timeout: float
) -> tuple[int, str]:
    """Send a GET request and return the status and body. Headers aren't forwarded on redirects."""
    request = urllib.request.Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode(
                response.headers.get_content_charset("utf-8-sig")
            )
    except urllib.error.HTTPError as http_error:
        return http_error.code, http_error.read().decode(errors="replace")


def basic_login() -> dict[str, str]:
    """Build the HTTP Basic authentication header from the calling executor's environment variables."""
    missing_vars = [
        name for name in (USER_ENV_VAR, PASSWORD_ENV_VAR) if name not in os.environ
    ]
    if missing_vars:
        raise ResourceUnavailableError(
            f"set {' and '.join(missing_vars)} in the executors' environment"
        )
    credentials = f"{os.environ[USER_ENV_VAR]}:{os.environ[PASSWORD_ENV_VAR]}"
    return {"Authorization": "Basic " + base64.b64encode(credentials.encode()).decode()}


@dataclass(frozen=True)
class Service:
    """An HTTP client for the feed service. It stores no secrets, so none can leak into plans or event logs.

    Attributes:
        base_url: URL prefix for each entity's endpoint.
        project_code: Sent as the ``project_code`` header, if set.
        connections: Maximum number of concurrent requests across the cluster.
        window_timeout: Timeout in seconds for one window of a dated entity.
        snapshot_timeout: Timeout in seconds for a snapshot.
        tries: Maximum number of attempts. Transport errors, 429s and 5xx responses are retried.
        retry_pause: Backoff in seconds before the first retry; doubles with each further retry.
        login: Returns the authentication headers; called on the executors.
        transport: Sends a single GET request.
        headers: Extra headers, which override the defaults. Supply secrets through ``login`` instead.
    """

    base_url: str
    project_code: str | None = None
    connections: int = 16
    window_timeout: float = 120
    snapshot_timeout: float = 180
    tries: int = 1
    retry_pause: float = 1
    login: Callable[[], Mapping[str, str]] = basic_login
    transport: Transport = urllib_transport
    headers: Mapping[str, str] = field(default_factory=dict)

    def get(
        self, endpoint: str, branch_id: int, window: Mapping[str, str] | None
    ) -> dict:
        """Send a request and return its ``status``, ``error`` and ``body``. Failures are returned, not raised."""
        url = (
            self.base_url.rstrip("/")
            + endpoint
            + (f"?{urlencode(window)}" if window else "")
        )
        headers = {
            **self.login(),
            "Accept": _JSON_CONTENT_TYPE,
            "Content-Type": _JSON_CONTENT_TYPE,
            "filial_id": str(branch_id),
        }
        if self.project_code:
            headers["project_code"] = self.project_code
        headers |= self.headers
        timeout = self.window_timeout if window else self.snapshot_timeout

        response = self._ask(url, headers, timeout)
        for retry in range(self.tries - 1):
            if (
                not response["error"]
                and response["status"] < 500
                and response["status"] != 429
            ):
                break
            time.sleep(self.retry_pause * 2**retry)
            response = self._ask(url, headers, timeout)
        return response

    def _ask(self, url: str, headers: Mapping[str, str], timeout: float) -> dict:
        try:
            status, body = self.transport(url, headers, timeout)
        except (OSError, HTTPException, UnicodeError, LookupError) as error:
            return {"status": None, "error": describe(error), "body": None}
        return {"status": status, "error": None, "body": body}


_FETCH_RESULT_SCHEMA = pa.schema(
    {
        "fetched_at": pa.timestamp("us"),
        "status": pa.int32(),
        "error": pa.string(),
        "body": pa.string(),
    }
)
_REQUEST_COLUMNS = [
    "response_id",
    "entity",
    "filial_id",
    "date_begin",
    "date_end",
    "run_mode",
    "retry_of",
]
_BODY_CHARACTERS_PER_BATCH = 16 * 2**20


def fetch(requests_df: DataFrame, service: Service, path: str) -> DataFrame:
    """Send every request, write the responses to the new directory ``path`` and return them.

    ``requests_df`` needs ``endpoint`` and all response columns except the fetch results. The returned
    DataFrame reads from the landed table, so downstream jobs never call the service again.
    """
    spark = requests_df.sparkSession
    # Pickle these modules by value so the library doesn't have to be installed on the executors.
    for module_name in (__name__, describe.__module__):
        cloudpickle.register_pickle_by_value(sys.modules[module_name])
    date_params = struct(
        *(format_request_date(name).alias(name) for name in ("date_begin", "date_end"))
    )
    plan_df = requests_df.withColumn(
        "window", when(isnotnull("date_begin"), date_params)
    )
    output_cols = StructType.fromDDL(RESPONSE_SCHEMA).names

    def call_service(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            responses, buffered_chars = [], 0
            for n_processed, request in enumerate(batch.to_pylist(), start=1):
                response = service.get(
                    request["endpoint"], request["filial_id"], request["window"]
                )
                responses.append(
                    {**response, "fetched_at": datetime.now(UTC).replace(tzinfo=None)}
                )
                buffered_chars += len(response["body"] or "")
                if (
                    buffered_chars >= _BODY_CHARACTERS_PER_BATCH
                    or n_processed == batch.num_rows
                ):
                    request_batch = batch.slice(
                        n_processed - len(responses), len(responses)
                    )
                    response_batch = pa.RecordBatch.from_pylist(
                        responses, _FETCH_RESULT_SCHEMA
                    )
                    col_names = request_batch.schema.names + response_batch.schema.names
                    yield pa.record_batch(
                        request_batch.columns + response_batch.columns, col_names
                    ).select(output_cols)
                    responses, buffered_chars = [], 0

    partitioned_df = plan_df.select(
        *_REQUEST_COLUMNS, "endpoint", "window"
    ).repartition(service.connections, "response_id")
    partitioned_df.sortWithinPartitions("response_id").mapInArrow(
        call_service, RESPONSE_SCHEMA
    ).write.parquet(path)
    return spark.read.schema(RESPONSE_SCHEMA).parquet(path)
