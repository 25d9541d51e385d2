"""Strict parsing and comparison of JSON values stored as VARIANT, without type coercion."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    call_function,
    coalesce,
    concat,
    expr,
    format_string,
    from_json,
    get,
    is_variant_null,
    isnotnull,
    isnull,
    json_array_length,
    lit,
    map_entries,
    map_filter,
    map_keys,
    map_values,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    sha2,
    substring,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
    zip_with,
)

from feedloom.functions.control import let

# The sentinel is random so that a document can't spoof the end of input.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_UNBOUNDED_JSON_OPTIONS = {
    **_STRICT_JSON_OPTIONS,
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}
# A VARIANT is at most five times the size of its JSON, so text up to this size always fits the 128 MiB limit.
_SAFE_VARIANT_BYTES = 16 * 2**20

# Tokenizes JSON into strings, numbers and the text between them.
_TOKEN_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?\d[\d.E-]*+|[^"\d-]++'
# Matches the suffix of a double that Spark formats differently from the equivalent decimal.
_DOUBLE_SUFFIX_PATTERN = r"\d(?:\.0|E-?\d+)"
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def parse_value(text: Column) -> Column:
    """Parse ``text`` as a VARIANT, returning SQL null unless it is exactly one valid JSON value.

    Spark's parsers ignore trailing content after the first value. Wrapping the text in an array with
    a sentinel as the second element forces them to consume the entire input.
    """
    wrapped = from_json(
        concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')),
        "array<variant>",
        _STRICT_JSON_OPTIONS,
    )
    return let(
        wrapped,
        lambda pair: when(
            _try_cast(get(pair, 1), "string") == _END_SENTINEL, get(pair, 0)
        ),
    )


def is_valid(text: Column) -> Column:
    """Check that ``text`` is exactly one valid JSON value. It isn't materialized, so any size or depth works."""
    wrapped = concat(lit('{"skipped":'), text, lit(f',"{_END_SENTINEL}":true}}'))
    valid_in_object = from_json(
        wrapped, f"{_END_SENTINEL} boolean", _UNBOUNDED_JSON_OPTIONS
    )[_END_SENTINEL]
    # Text such as ``1, "more": 2`` parses inside an object, so also require it to parse inside an array.
    wrapped = concat(lit('{"skipped":['), text, lit(f'],"{_END_SENTINEL}":true}}'))
    valid_in_array = from_json(
        wrapped, f"{_END_SENTINEL} boolean", _UNBOUNDED_JSON_OPTIONS
    )[_END_SENTINEL]
    return isnotnull(when(valid_in_object, valid_in_array))


def starts_with_bracket(text: Column, bracket: str) -> Column:
    """Check whether valid JSON text is an array (``[``) or an object (``{``)."""
    return text.rlike(rf"\A\s*+\{bracket}")


def extract_array_members(text: Column) -> Column:
    """Return the array-valued members of a valid JSON object as (name, JSON text) entries, in document order."""

    def parse_string_map(json_text: Column) -> Column:
        return from_json(json_text, "map<string, string>", _UNBOUNDED_JSON_OPTIONS)

    # Parsed strings lose their quotes. Pad those starting with "[" so they aren't mistaken for arrays.
    padded_text = regexp_replace(text, r'"(?=\[|\\u005[Bb])', '" ')
    entries = zip_with(
        map_entries(parse_string_map(text)),
        map_values(parse_string_map(padded_text)),
        lambda entry, padded_value: when(padded_value.startswith("["), entry),
    )
    return array_compact(entries)


def parse_elements(array_text: Column) -> Column:
    """Parse a valid JSON array into one VARIANT per element. Return null if any exceeds the VARIANT limits."""
    return from_json(array_text, "array<variant>", _STRICT_JSON_OPTIONS)


def parse_object(text: Column) -> Column:
    """Parse ``text`` as a JSON object, returning null for any other input."""
    return let(parse_value(text), lambda value: when(is_object(value), value))


def is_oversized_object(text: Column) -> Column:
    """Check whether text rejected by :func:`parse_object` is a valid object that is too deep or too large."""
    is_too_deep = isnull(json_array_length(format_string("[%s]", text)))
    return (
        starts_with_bracket(text, "{")
        & is_valid(text)
        & ((octet_length(text) > _SAFE_VARIANT_BYTES) | is_too_deep)
    )


def _try_cast(value: Column, data_type: str) -> Column:
    return try_variant_get(value, "$", data_type)


def members(value: Column) -> Column:
    """Return an object's members as a map, or null for a non-object."""
    return _try_cast(value, "map<string, variant>")


def member(value: Column, name: str | Column) -> Column:
    """Return the top-level member with exactly this name, or SQL null if it is missing."""
    return (
        get_path(value, [name])
        if isinstance(name, str)
        else try_element_at(members(value), name)
    )


def get_path(value: Column, path: Sequence[str], data_type: str = "variant") -> Column:
    """Return the nested value at ``path`` cast to ``data_type``, or null if it is missing or the cast fails."""
    if any('"' in name for name in path):
        # Spark's path syntax can't escape quotes, so look these names up one level at a time.
        return _try_cast(reduce(member, map(lit, path), value), data_type)
    return try_variant_get(
        value, "$" + "".join(f'["{name}"]' for name in path), data_type
    )


def member_names(value: Column) -> Column:
    """Return an object's member names without copying their values."""
    return map_keys(_try_cast(value, "map<string, struct<>>"))


def non_object_member_names(value: Column) -> Column:
    """Return the names of the members whose values aren't objects."""
    return map_keys(
        map_filter(
            _try_cast(value, "map<string, struct<>>"), lambda _, child: isnull(child)
        )
    )


def elements(value: Column) -> Column:
    """Return an array's elements, or null for a non-array."""
    return _try_cast(value, "array<variant>")


def is_object(value: Column) -> Column:
    return isnotnull(_try_cast(value, "struct<>"))


def is_array(value: Column) -> Column:
    return isnotnull(_try_cast(value, "array<struct<>>"))


def is_not_null(value: Column) -> Column:
    """Check that the value is neither JSON null nor SQL null."""
    return isnotnull(value) & ~is_variant_null(value)


def count_objects(value: Column) -> Column:
    """Count the array elements that are objects. Return 0 for a non-array."""
    return coalesce(
        array_size(array_compact(_try_cast(value, "array<struct<>>"))), lit(0)
    )


def json_type(value: Column) -> Column:
    """Return the JSON type (object, array, string, boolean, integer or number), or null for a null value.

    An integer has no fraction or exponent and fits in 64 bits. Any other numeric value is a number.
    """
    scalar_types = expr(
        "map('STR', 'string', 'BIG', 'integer', 'DEC', 'number', 'DOU', 'number', 'BOO', 'boolean')"
    )
    scalar_type = try_element_at(
        scalar_types, substring(schema_of_variant(value), 1, 3)
    )
    return (
        when(is_array(value), "array")
        .when(is_object(value), "object")
        .otherwise(scalar_type)
    )


def json_kind(value: Column) -> Column:
    """Like :func:`json_type`, but report integers as ``number``."""
    return replace(json_type(value), lit("integer"), lit("number"))


def has_type(value: Column, expected_type: str | Column) -> Column:
    """Check whether a non-null value has the expected JSON type. Integers also match ``number``."""
    if isinstance(expected_type, str):
        return (json_kind if expected_type == "number" else json_type)(
            value
        ) == expected_type
    return (json_type(value) == expected_type) | (json_kind(value) == expected_type)


SPARK_TYPES = {
    "string": "string",
    "integer": "bigint",
    "number": "double",
    "boolean": "boolean",
}


def typed(value: Column, expected_type: str) -> Column:
    """Cast the value to a Spark scalar if it has the expected JSON type, otherwise return null."""
    return when(
        has_type(value, expected_type), _try_cast(value, SPARK_TYPES[expected_type])
    )


def canonical_json(value: Column) -> Column:
    """Serialize to canonical JSON, so equal values match regardless of member order, whitespace or notation."""

    def normalize_token(token: Column) -> Column:
        decimal_text = call_function(
            "format_number", token.cast("double") + 0.0, lit(_PLAIN_DECIMAL_FORMAT)
        )
        return when(
            token.rlike(rf"{_DOUBLE_SUFFIX_PATTERN}\z"), decimal_text
        ).otherwise(token)

    def normalize_numbers(text: Column) -> Column:
        tokens = regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)
        normalized = array_join(transform(tokens, normalize_token), "")
        return when(
            text.rlike(rf"{_DOUBLE_SUFFIX_PATTERN}(?:[,\]}}]|\z)"), normalized
        ).otherwise(text)

    # Casting sorts members and strips trailing zeros from decimals, but leaves top-level strings unquoted.
    return when(has_type(value, "string"), to_json(value)).otherwise(
        let(_try_cast(value, "string"), normalize_numbers)
    )


def equality_key(value: Column) -> Column:
    """Return a string grouping or join key that matches exactly when JSON values are equal. Null stays null.

    ``7`` equals ``7.0`` but not ``"7"``, and large integers keep full precision.
    """
    return let(
        value,
        lambda bound: coalesce(
            concat(lit('"'), typed(bound, "string")), canonical_json(bound)
        ),
    )


def fingerprint(value: Column) -> Column:
    """Hash a whole record into a fixed-size equivalent of :func:`equality_key` to keep shuffle keys short."""
    return sha2(canonical_json(value), 256)
