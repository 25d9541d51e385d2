"""Classify HTTP responses as successful or failed, and extract records from their JSON envelopes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_prepend,
    array_size,
    coalesce,
    col,
    format_string,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    map_filter,
    map_keys,
    posexplode_outer,
    size,
    struct,
    try_element_at,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from feedloom.bounded import create_empty_df
from feedloom.files import PARQUET_OPTIONS
from feedloom.functions import json_values as J
from feedloom.functions.control import find_first, let, with_column_evaluated_once

RESPONSE_SCHEMA = (
    "response_id bigint, entity string, filial_id bigint, date_begin date, date_end date, "
    "fetched_at timestamp_ntz, run_mode string, retry_of bigint, status int, error string, body string"
)

# Members that may hold a response's records, in priority order. A member named after the entity takes precedence.
ENVELOPE_MEMBERS = ("data", "rows", "result", "items", "list")

# Outcome for a valid body with a record that Spark can't represent. Skipping it would lose data, so the entity fails.
UNREADABLE = "unreadable"

_REQUEST_COLUMNS = (
    "response_id",
    "entity",
    "filial_id",
    "date_begin",
    "date_end",
    "fetched_at",
)
_LANDING_SCHEMA = (
    "response_id bigint, entity string, filial_id bigint, date_begin date, date_end date, "
    "fetched_at timestamp_ntz, outcome string, reason string, n_records bigint, body string, "
    "first_members array<string>, position int, record variant, part string"
)


def scan_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each response once and classify its outcome. Failures are reported as rows and never raise.

    A valid body that is too large for one VARIANT is split into records first, so the limits of 128 MiB and
    1,000 nesting levels apply only to individual records.

    Adds:
        outcome: ``transport_error``, ``http_error``, ``bad_json``, :data:`UNREADABLE`, ``empty`` or ``ok``.
        reason: The failure reason; null if and only if the response succeeded.
        found_under: The member that holds the record array; null for a top-level array.
        elements: The record array. Only its object elements count as records.
        n_records: The number of records.
    """
    status = col("status")
    error = col("error")
    content = col("_content")
    is_transport_error = isnotnull(error) | isnull(status)
    is_http_error = status >= 400
    parsed_df = with_column_evaluated_once(
        responses_df,
        "_content",
        when(~(is_transport_error | is_http_error), _parse_body()),
    )

    n_records = coalesce(array_size(F.filter(content["elements"], J.is_object)), lit(0))
    outcome = (
        when(is_transport_error, "transport_error")
        .when(is_http_error, "http_error")
        .when(isnull(content), "bad_json")
        .when(content["is_lost"], UNREADABLE)
        .when(col("n_records") == 0, "empty")
        .otherwise("ok")
    )
    reason = (
        when(is_transport_error, coalesce(error, lit("no HTTP status")))
        .when(is_http_error, format_string("HTTP status %d", status))
        .when(isnull(content), "the body isn't one valid JSON value")
        .when(
            content["is_lost"],
            "a record has over 128 MiB, over 1,000 levels or one member name twice",
        )
    )
    counted_df = parsed_df.withColumns(
        {"found_under": content["found_under"], "n_records": n_records.cast("bigint")}
    )
    return counted_df.withColumns(
        {"outcome": outcome, "reason": reason, "elements": content["elements"]}
    ).drop("_content")


@cache
def _parse_body() -> Column:
    """Parse ``body`` into ``(found_under, elements, is_lost)``, or null if it isn't a single valid JSON value."""
    body = col("body")

    def unwrap_with_fallback(document: Column) -> Column:
        return when(isnotnull(document), _unwrap_document(document, body)).when(
            J.is_valid(body), _unwrap_text(body)
        )

    return let(J.parse_value(body), unwrap_with_fallback)


def _content(member_name: Column, elements: Column, is_unreadable: Column) -> Column:
    return struct(
        member_name.alias("found_under"),
        elements.alias("elements"),
        is_unreadable.alias("is_lost"),
    )


def _select_records_member(array_names: Column, ordered_names: Column) -> Column:
    def find_first_array(names: Column) -> Column:
        return find_first(names, lambda name: array_contains(array_names, name))

    known_members = F.array(col("entity"), *map(lit, ENVELOPE_MEMBERS))
    return when(
        size(array_names) > 0,
        coalesce(find_first_array(known_members), find_first_array(ordered_names)),
    )


def _unwrap_document(document: Column, body: Column) -> Column:
    def extract_records(arrays: Column) -> Column:
        def build_content(name: Column) -> Column:
            return _content(
                name,
                coalesce(J.elements(document), try_element_at(arrays, name)),
                lit(False),
            )

        # VARIANT sorts object members, so their original order has to come from the raw JSON.
        return let(
            _select_records_member(map_keys(arrays), json_object_keys(body)),
            build_content,
        )

    members = try_variant_get(document, "$", "map<string, array<variant>>")
    return let(map_filter(members, lambda _, array: isnotnull(array)), extract_records)


def _unwrap_text(body: Column) -> Column:
    def extract_records(arrays: Column) -> Column:
        name = _select_records_member(arrays["key"], arrays["key"])
        member_text = find_first(arrays, lambda entry: entry["key"] == name)["value"]
        array_text = when(J.starts_with_bracket(body, "["), body).otherwise(member_text)
        expects_array = isnotnull(array_text) | (
            J.starts_with_bracket(body, "{") & isnull(arrays)
        )
        return let(
            J.parse_elements(array_text),
            lambda parsed: _content(name, parsed, expects_array & isnull(parsed)),
        )

    return let(
        when(J.starts_with_bracket(body, "{"), J.extract_array_members(body)),
        extract_records,
    )


def has_failed() -> Column:
    """Return whether a scanned response or receipt represents a failure."""
    return isnotnull("reason")


def explode_records(scanned_df: DataFrame) -> DataFrame:
    """Explode scanned responses into one row per record. Arrival order is by response ID, then position."""
    exploded_df = scanned_df.drop("body").select(
        "*", posexplode_outer("elements").alias("position", "record")
    )
    return (
        exploded_df.filter(J.is_object(col("record")))
        .drop("elements")
        .withColumn("seq", col("response_id"))
    )


def unpack_responses(responses_df: DataFrame) -> DataFrame:
    """Build the rows of a :class:`Landing`: one receipt (status row) per response and one row per record."""
    record = col("record")
    elements = col("elements")
    # Project before exploding: expressions selected alongside a generator are evaluated for every generated row.
    receipts_df = scan_responses(responses_df).select(
        *_REQUEST_COLUMNS,
        "outcome",
        "reason",
        "n_records",
        when(has_failed(), col("body")).alias("body"),
        J.member_names(find_first(elements, J.is_object)).alias("first_members"),
        elements,
    )
    receipt_and_records = posexplode_outer(array_prepend(elements, lit(None))).alias(
        "position", "record"
    )
    exploded_df = receipts_df.select("*", receipt_and_records).drop("elements")
    part = (
        when(isnotnull(record), "records")
        .when(has_failed(), "rejected")
        .otherwise("accepted")
    )
    return exploded_df.filter(isnull(record) | J.is_object(record)).withColumns(
        {
            "first_members": when(isnull(record), col("first_members")),
            "position": when(isnotnull(record), col("position") - 1),
            "part": part,
        }
    )


@dataclass(frozen=True)
class Landing:
    """Unpacked responses, written to three partitions by a single job that parses each body once.

    ``part=records`` holds the records, ``part=accepted`` holds one receipt per successful response, and
    ``part=rejected`` quarantines failed responses with their failure reason and raw body.
    """

    rows: DataFrame

    @classmethod
    def write(cls, responses_df: DataFrame, path: str) -> Landing:
        """Unpack responses into ``path``, overwriting any existing data."""
        unpack_responses(responses_df).write.mode("overwrite").options(
            **PARQUET_OPTIONS
        ).partitionBy("part").parquet(path)
        return cls.read(responses_df.sparkSession, path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Landing:
        return cls(spark.read.schema(_LANDING_SCHEMA).parquet(path))

    @classmethod
    def empty(cls, spark: SparkSession) -> Landing:
        return cls(create_empty_df(spark, StructType.fromDDL(_LANDING_SCHEMA)))

    def records(self) -> DataFrame:
        records_df = self.rows.filter("part = 'records'")
        return records_df.select(
            *_REQUEST_COLUMNS, col("response_id").alias("seq"), "position", "record"
        )

    def receipts(self) -> DataFrame:
        """Return one row per response, including failures. ``first_members`` lists its first record's members."""
        receipts_df = self.rows.filter("part != 'records'")
        return receipts_df.select(
            *_REQUEST_COLUMNS, "outcome", "reason", "n_records", "first_members"
        )

    def rejected(self) -> DataFrame:
        return self.rows.filter("part = 'rejected'").select(
            *_REQUEST_COLUMNS, "outcome", "reason", "body"
        )
