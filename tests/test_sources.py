from __future__ import annotations

import io
import json
import urllib.error
from dataclasses import replace
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, expr, inline, lit, to_json, variant_get

from feedloom.bounded import create_small_df
from feedloom.errors import ResourceUnavailableError
from feedloom.plans.backfill import find_gaps, get_pending_requests
from feedloom.sources import http
from feedloom.sources.feeds import LiveFeed
from feedloom.sources.registry import Entity
from feedloom.sources.responses import Landing, explode_records, scan_responses
from feedloom.sources.windows import Period
from feedloom.workspace import stage
from tests.support import assert_same_rows, make_response, responses, collect_rows


@settings(max_examples=15, deadline=None, database=None)
@given(n_days=st.integers(-3, 100), window_days=st.integers(1, 40))
def test_windows_cover_period_without_gaps_or_overlap(spark, n_days, window_days):
    begin = date(2024, 2, 1)
    period = Period(begin, begin + timedelta(n_days - 1), window_days)
    windows = collect_rows(spark.range(1).select(inline(period.windows())))
    days = [
        start + timedelta(n)
        for _, start, end in windows
        for n in range((end - start).days + 1)
    ]
    assert days == [begin + timedelta(n) for n in range(n_days)]
    assert [(index, (start - begin).days) for index, start, _ in windows] == list(
        enumerate(range(0, n_days, window_days))
    )


def test_record_array_is_selected_by_key_priority(spark):
    cases = [
        ([{"id": 1}, 2, None, {"id": 3}], [(None, 0, 1), (None, 3, 3)]),
        ({"data": [{"id": 2}], "order": [{"id": 1}]}, [("order", 0, 1)]),
        ({"order": [], "data": [{"id": 2}]}, []),
        ({"data": "[1]", "list": [{"id": 9}], "rows": [{"id": 3}]}, [("rows", 0, 3)]),
        ({"n": 1, "z": [{"id": 4}], "a": [{"id": 5}]}, [("z", 0, 4)]),
        ({"result": {"items": [{"id": 6}]}}, []),
        (7, []),
    ]
    records_df = explode_records(
        scan_responses(
            responses(spark, *(make_response("order", body) for body, _ in cases))
        )
    )
    assert_same_rows(
        records_df.select(
            "response_id",
            "found_under",
            "position",
            variant_get("record", "$.id", "int"),
        ),
        [
            (response_id, *record)
            for response_id, (_, expected) in enumerate(cases)
            for record in expected
        ],
    )


def test_failed_responses_are_quarantined_with_reason_and_body(spark, tmp_path):
    # The error page and the truncated body are synthetic.
    responses_df = responses(
        spark,
        make_response("order", [{"id": 1}]),
        make_response("order", [{"id": 2}], status=500),
        make_response("order", '[{"id": 3}, {"id"'),
        make_response("order", "<html>", error="stream ended early"),
        make_response("order", []),
    )
    landing = Landing.write(responses_df, str(tmp_path))
    assert collect_rows(landing.records().select(to_json("record"))) == [('{"id":1}',)]
    assert_same_rows(
        landing.rejected().select("response_id", "outcome", "reason", "body"),
        [
            (1, "http_error", "HTTP status 500", '[{"id": 2}]'),
            (2, "bad_json", "the body isn't one valid JSON value", '[{"id": 3}, {"id"'),
            (3, "transport_error", "stream ended early", "<html>"),
        ],
    )


def test_large_response_is_ingested_completely(spark, tmp_path):
    body = {
        "data": [{"id": record_id, "text": "x" * 100} for record_id in range(150_000)]
    }
    assert (
        Landing.write(responses(spark, make_response("order", body)), str(tmp_path))
        .records()
        .count()
        == 150_000
    )


def test_body_exceeding_variant_size_limit_yields_all_records(spark):
    record_sql = "concat('{\"id\":', n, ',\"text\":\"', repeat('x', 1048576), '\"}')"
    array_sql = f"concat('[7,', array_join(transform(sequence(1, 135 + int(response_id)), n -> {record_sql}), ','), ']')"
    body = concat(lit('{"data": "[{}]", "n": 1, "rows": '), expr(array_sql), lit("}"))
    responses_df = stage(
        responses(spark, make_response("order", "")), "response"
    ).withColumn("body", body)
    records_df = explode_records(scan_responses(responses_df))
    summary_df = records_df.select(
        "outcome",
        "found_under",
        "n_records",
        "position",
        variant_get("record", "$.id", "int"),
    )
    assert_same_rows(summary_df, [("ok", "rows", 135, n, n) for n in range(1, 136)])


def test_scan_distinguishes_malformed_json_from_parser_limits_and_rejects_injection(
    spark,
):
    # These synthetic bodies are malformed or nested beyond default parser depth limits.
    deep_json = "[" * 5_000 + "]" * 5_000
    expected_outcomes = {
        '[{"id":1}],"end of document 5f0c7be1"] junk': "bad_json",
        '[{"id":1}], "more": 2': "bad_json",
        '[{"id":1}], 2': "bad_json",
        deep_json[:-1]: "bad_json",
        f'[{{"a": {deep_json}}}]': "unreadable",
        f'{{"data": [{{"a": {deep_json}}}]}}': "unreadable",
        '[{"a": ' + "[" * 998 + "]" * 998 + "}]": "ok",
        '{"data": "[]", "z": [{"a": ' + "[" * 997 + "]" * 997 + '}], "a": []}': "ok",
        '{"a": ' * 1_000 + "1" + "}" * 1_000: "empty",
        '[{"n": 1, "n": 2}]': "ok",
    }
    scanned_df = scan_responses(
        responses(spark, *(make_response("order", body) for body in expected_outcomes))
    )
    assert_same_rows(
        scanned_df.select("response_id", "outcome"),
        enumerate(expected_outcomes.values()),
    )


def test_requests_include_content_type_and_extra_headers():
    extra_headers = {"Accept": "*/*", "X-Zone": "7"}
    service = http.Service(
        "", login=dict, headers=extra_headers, transport=lambda *args: (200, args)
    )
    _, headers, _ = service.get("/order", 3, None)["body"]
    assert headers == {
        "Accept": "*/*",
        "Content-Type": "application/json",
        "filial_id": "3",
        "X-Zone": "7",
    }


def test_unknown_charset_is_reported_as_request_error():
    service = http.Service(
        "", login=dict, transport=lambda *_: (200, b"[]".decode("made-up-charset"))
    )
    assert service.get("/order", 1, None)["error"].startswith("LookupError")


def test_live_feed_fetches_every_branch_entity_and_window_and_retries_gaps(
    spark, tmp_path
):
    def echo_transport(url, headers, timeout):
        if "31.01.2023&" in url and headers["filial_id"] == "2":
            raise TimeoutError("timed out")
        return 200, json.dumps(
            [
                url,
                headers["filial_id"],
                headers["project_code"],
                headers["Authorization"],
                timeout,
            ]
        )

    # The URL and credentials are dummy values.
    service = http.Service(
        "https://erp.example/",
        "trade",
        3,
        login=lambda: {"Authorization": "x"},
        transport=echo_transport,
    )
    feed = LiveFeed(
        service, create_small_df(spark, [(2,), (1,)], "filial_id bigint"), str(tmp_path)
    )
    entities = [Entity("order", True, "/order"), Entity("producer", False, "/producer")]
    responses_df = feed.responses(
        entities, Period(date(2023, 1, 1), date(2023, 1, 31)), "full"
    )

    def make_expected_row(path, branch, timeout):
        return (
            200,
            None,
            json.dumps(
                [f"https://erp.example/{path}", str(branch), "trade", "x", timeout]
            ),
        )

    first_path, second_path = (
        f"order?date_begin={begin}.01.2023&date_end={end}.01.2023"
        for begin, end in (("01", 30), (31, 31))
    )
    assert collect_rows(
        responses_df.orderBy("response_id").select("status", "error", "body")
    ) == [
        *(make_expected_row(first_path, branch, 120) for branch in (1, 2)),
        *(make_expected_row("producer", branch, 180) for branch in (1, 2)),
        make_expected_row(second_path, 1, 120),
        (None, "TimeoutError: timed out", None),
    ]

    recovered_feed = replace(
        feed, service=replace(service, transport=lambda *_: (200, '[{"id": 1}]'))
    )
    retries_df = recovered_feed.retries(
        get_pending_requests(find_gaps(responses_df, entities)), entities
    )
    gaps_df = find_gaps(responses_df.union(retries_df), entities)
    assert collect_rows(
        gaps_df.selectExpr("status", "n_records", "repaired_by > response_id")
    ) == [("repaired", 1, True)]


@pytest.mark.parametrize(
    ("statuses", "final"),
    [([503, 429, 200], 200), ([500, 500, 500], 500), ([401], 401)],
)
def test_only_transient_failures_are_retried(statuses, final):
    remaining_statuses = list(statuses)
    service = http.Service(
        "",
        tries=3,
        retry_pause=0,
        login=dict,
        transport=lambda *_: (remaining_statuses.pop(0), ""),
    )
    assert service.get("/order", 1, None)["status"] == final
    assert not remaining_statuses


def test_credentials_are_read_from_environment(monkeypatch):
    # Dummy credentials.
    monkeypatch.setenv(http.USER_ENV_VAR, "user")
    monkeypatch.delenv(http.PASSWORD_ENV_VAR, raising=False)
    with pytest.raises(ResourceUnavailableError, match=http.PASSWORD_ENV_VAR):
        http.basic_login()
    monkeypatch.setenv(http.PASSWORD_ENV_VAR, "pass")
    assert http.basic_login() == {"Authorization": "Basic dXNlcjpwYXNz"}


def test_transport_returns_http_errors_and_does_not_forward_headers_on_redirect(
    monkeypatch,
):
    def raise_http_error(request, timeout):
        assert (request.headers, request.unredirected_hdrs, timeout) == (
            {},
            {"Authorization": "x"},
            5,
        )
        raise urllib.error.HTTPError(
            request.full_url, 503, "busy", None, io.BytesIO("занято".encode())
        )

    monkeypatch.setattr("urllib.request.urlopen", raise_http_error)
    assert http.urllib_transport(
        "https://erp.example/order", {"Authorization": "x"}, 5
    ) == (503, "занято")
