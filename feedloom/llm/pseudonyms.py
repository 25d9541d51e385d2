"""Format-preserving pseudonymization of PII, using only Spark SQL expressions.

A regex finds candidates, per-type validation filters out false positives, and a keyed Feistel network permutes each
value within the valid values of its format. The mapping is therefore deterministic across documents and runs,
is collision-free, and needs no lookup table.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    decode,
    element_at,
    explode,
    floor,
    format_string,
    greatest,
    lit,
    lpad,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    unhex,
    when,
    zip_with,
)

from feedloom.errors import ConfigurationError
from feedloom.functions.control import find_first, let
from feedloom.llm.feistel import permute_symbols
from feedloom.llm.frames import with_struct_fields

# A match must not be part of a longer word, number or dot-separated sequence.
_LEFT_BOUNDARY = r"(?<![A-Za-z0-9])(?<![0-9]\.)"
_RIGHT_BOUNDARY = r"(?![A-Za-z0-9]|\.[0-9])"
# Every candidate contains one of these, and checking for them is much faster than running the full regex.
_PREFILTER_PATTERN = "[0-9@=:]"
_ACCESS_KEY_PREFIX = "AKIA"

_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
# The same alphabets, split so that hexadecimal text stays hexadecimal.
_HEX_PRESERVING_ALPHABETS = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
)
# Non-ASCII letters are permuted within their Unicode category and their aligned block of this many code points.
_LETTER_BLOCK = 128
_LETTER_CATEGORIES = ("Ll", "Lu", "Lo")
# The 73,049 days of the years 1900 to 2099, factored into a grid.
_MIN_DATE = date(1900, 1, 1)
_DAY_ROWS, _DAY_COLUMNS = 17, 4_297
_NATIONAL_DIGITS = 10
# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


@dataclass(frozen=True)
class PiiType:
    """A type of PII. ``replace(value, key)`` returns the pseudonym, or null for an invalid value."""

    name: str
    pattern: str
    replace: Callable[[Column, Column], Column]
    before: str = _LEFT_BOUNDARY
    after: str = _RIGHT_BOUNDARY


def _extract_numbers(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<bigint>")


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` in ``text`` with the corresponding element of ``replacements``."""
    segments = zip_with(
        split(text, pattern),
        replacements.cast("array<string>"),
        lambda a, b: concat_ws("", a, b),
    )
    return array_join(segments, "")


def _permute_digits(digits: Column, key: Column) -> Column:
    return permute_symbols(digits, array_repeat(lit(10), size(digits)), key)


def _luhn_digit(digits: Column) -> Column:
    """Compute the Luhn check digit for ``digits``."""
    weighted = transform(reverse(digits), lambda digit, index: digit * (2 - index % 2))
    total = aggregate(
        weighted,
        lit(0).cast("bigint"),
        lambda acc, n: acc + when(n > 9, n - 9).otherwise(n),
    )
    return pmod(-total, lit(10))


def _pseudonymize_card(value: Column, key: Column) -> Column:
    """Pseudonymize a card number, preserving the first (network) digit and recomputing the check digit."""

    def replace(digits: Column) -> Column:
        is_valid = _luhn_digit(F.slice(digits, 1, size(digits) - 1)) == element_at(
            digits, -1
        )
        payload = concat(
            F.slice(digits, 1, 1),
            _permute_digits(F.slice(digits, 2, size(digits) - 2), key),
        )
        with_check_digit = let(
            payload, lambda permuted: array_append(permuted, _luhn_digit(permuted))
        )
        return when(is_valid, _replace_matches(value, r"\d", with_check_digit))

    return let(_extract_numbers(value, r"\d"), replace)


def _pseudonymize_phone(value: Column, key: Column) -> Column:
    """Permute only the last ten digits, so a number gets the same pseudonym with or without its country code."""

    def replace(digits: Column) -> Column:
        prefix_length = greatest(
            size(digits) - _NATIONAL_DIGITS, value.startswith("+").cast("int")
        )
        national = _permute_digits(
            F.slice(digits, prefix_length + 1, _NATIONAL_DIGITS), key
        )
        return _replace_matches(
            value, r"\d", concat(F.slice(digits, 1, prefix_length), national)
        )

    return let(_extract_numbers(value, r"\d"), replace)


def _pseudonymize_ip_address(value: Column, key: Column) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""

    def map_by_digit_count(
        octets: Column, one_digit: int, two_digits: int, three_digits: int
    ) -> Column:
        return transform(
            octets,
            lambda octet: when(octet < 10, one_digit)
            .when(octet < 100, two_digits)
            .otherwise(three_digits),
        )

    def replace(octets: Column) -> Column:
        is_valid = (array_max(octets) <= 255) & (
            array_join(octets.cast("array<string>"), ".") == value
        )
        lower_bounds = map_by_digit_count(octets, 0, 10, 100)
        radices = map_by_digit_count(octets, 10, 90, 156)
        permuted = permute_symbols(
            zip_with(octets, lower_bounds, lambda octet, low: octet - low), radices, key
        )
        return when(
            is_valid,
            _replace_matches(
                value,
                r"\d+",
                zip_with(permuted, lower_bounds, lambda rank, low: rank + low),
            ),
        )

    return let(_extract_numbers(value, r"\d+"), replace)


def _pseudonymize_ssn(value: Column, key: Column) -> Column:
    """Pseudonymize a valid SSN: no part may be zero, and the area number must be below 900 and not 666."""

    def format_ssn(ranks: Column) -> Column:
        area = ranks[0] + when(ranks[0] < 665, 1).otherwise(2)
        return format_string("%03d-%02d-%04d", area, ranks[1] + 1, ranks[2] + 1)

    def replace(parts: Column) -> Column:
        area = parts[0]
        is_valid = (array_min(parts) > 0) & (area != 666) & (area < 900)
        ranks = array(
            area - when(area < 666, 1).otherwise(2), parts[1] - 1, parts[2] - 1
        )
        return when(
            is_valid,
            let(permute_symbols(ranks, lit([898, 99, 9_999]), key), format_ssn),
        )

    return let(_extract_numbers(value, r"\d+"), replace)


def _date(value: Column, key: Column) -> Column:
    """Pseudonymize a date consistently across formats. Ambiguous slash-separated dates are parsed month first."""

    def replace(parts: Column) -> Column:
        year_first = value.rlike(r"^\d{4}")
        month_first = value.contains("/") & (parts[0] <= 12)

        def format_date(new_date: Column) -> Column:
            y, m, d = (date_format(new_date, field) for field in ("yyyy", "MM", "dd"))
            fields = when(year_first, array(y, m, d)).when(month_first, array(m, d, y))
            padded = _replace_matches(value, r"\d+", fields.otherwise(array(d, m, y)))
            return when(F.length(value) == 10, padded).otherwise(
                regexp_replace(padded, r"\b0", "")
            )

        def permute_date(day_offset: Column) -> Column:
            cell = array(floor(day_offset / _DAY_COLUMNS), day_offset % _DAY_COLUMNS)
            permuted = permute_symbols(cell, lit([_DAY_ROWS, _DAY_COLUMNS]), key)
            new_date = let(
                permuted,
                lambda coords: date_add(
                    lit(_MIN_DATE), (coords[0] * _DAY_COLUMNS + coords[1]).cast("int")
                ),
            )
            return when(
                day_offset.between(0, _DAY_ROWS * _DAY_COLUMNS - 1),
                let(new_date, format_date),
            )

        iso_parts = when(year_first, parts).when(
            month_first, array(parts[2], parts[0], parts[1])
        )
        iso_text = array_join(
            iso_parts.otherwise(reverse(parts)).cast("array<string>"), "-"
        )
        return let(datediff(iso_text.try_cast("date"), lit(_MIN_DATE)), permute_date)

    return let(_extract_numbers(value, r"\d+"), replace)


def _unicode_alphabet(character: Column) -> Column:
    """Return the letters in the same code point block and category as ``character``, or null for a non-letter."""
    start = F.ascii(character).bitwiseAND(-_LETTER_BLOCK)
    hex_codes = transform(
        sequence(start, start + _LETTER_BLOCK - 1),
        lambda code: lpad(F.hex(code), 8, "0"),
    )
    block = decode(unhex(array_join(hex_codes, "")), "UTF-32")
    category_alphabets = (
        when(
            character.rlike(rf"\p{{{category}}}"),
            regexp_replace(block, rf"\P{{{category}}}", ""),
        )
        for category in _LETTER_CATEGORIES
    )
    return coalesce(*category_alphabets)


def _permute_characters(value: Column, key: Column, alphabets: Sequence[str]) -> Column:
    """Permute characters within ``alphabets`` and other letters within their Unicode alphabet. Preserve the rest."""
    characters = regexp_extract_all(value, lit("(?s)."), 0)

    def get_alphabet(character: Column) -> Column:
        explicit_alphabet = find_first(
            lit(list(alphabets)), lambda alphabet: alphabet.contains(character)
        )
        return coalesce(explicit_alphabet, _unicode_alphabet(character), character)

    def replace(char_alphabets: Column) -> Column:
        ranks = zip_with(
            characters,
            char_alphabets,
            lambda character, alphabet: position(character, alphabet) - 1,
        )
        permuted = permute_symbols(
            ranks, transform(char_alphabets, lambda alphabet: F.length(alphabet)), key
        )
        new_chars = zip_with(
            char_alphabets,
            permuted,
            lambda alphabet, rank: substr(alphabet, (rank + 1).cast("int"), lit(1)),
        )
        return array_join(new_chars, "")

    return let(transform(characters, get_alphabet), replace)


def _pseudonymize_email(value: Column, key: Column) -> Column:
    """Pseudonymize an email address, preserving the top-level domain."""
    without_tld = regexp_replace(value, r"\.[^.]+$", "")
    return concat_ws(
        ".",
        _permute_characters(without_tld, key, _ALPHABETS),
        substring_index(value, ".", -1),
    )


def _iban_pattern() -> str:
    """Build a regex for IBANs of the correct length for their country, either compact or in groups of four."""

    def build_pattern(length: int, countries: str) -> str:
        n_groups, remainder = divmod(length - 5, 4)
        grouped = rf"(?: [A-Z\d]{{4}}){{{n_groups}}} [A-Z\d]{{{remainder + 1}}}"
        return rf"(?:{'|'.join(countries.split())})\d\d(?:[A-Z\d]{{{length - 4}}}|{grouped})"

    return (
        r"(?=[A-Z]{2}\d\d)(?:"
        + "|".join(starmap(build_pattern, _IBAN_COUNTRIES.items()))
        + ")"
    )


def _iban_check_digits(country: Column, account: Column) -> Column:
    """Compute the two IBAN check digits (ISO 7064, mod 97-10). Letters map to the numbers 10 to 35."""
    symbols = regexp_extract_all(concat(account, country, lit("00")), lit(r"\w"), 0)
    numbers = transform(symbols, lambda symbol: conv(symbol, 36, 10).cast("int"))
    remainder = aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97
    )
    return format_string("%02d", 98 - remainder)


def _pseudonymize_iban(value: Column, key: Column) -> Column:
    """Pseudonymize an IBAN, preserving the country code and spacing and recomputing the check digits."""
    country = substring(value, 1, 2)
    account = F.replace(substr(value, lit(5)), lit(" "))

    def format_iban(permuted: Column) -> Column:
        compact = concat(country, _iban_check_digits(country, permuted), permuted)
        return _replace_matches(
            value, r"\w", regexp_extract_all(compact, lit(r"\w"), 0)
        )

    is_valid = _iban_check_digits(country, account) == substring(value, 3, 2)
    return when(
        is_valid, let(_permute_characters(account, key, _ALPHABETS), format_iban)
    )


def _pseudonymize_access_key(value: Column, key: Column) -> Column:
    secret = substr(value, lit(len(_ACCESS_KEY_PREFIX) + 1))
    return concat(lit(_ACCESS_KEY_PREFIX), _permute_characters(secret, key, _ALPHABETS))


_SECRET_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? {0,3}(?:= {0,3}["']?|: {0,3}["'])"""


def _pseudonymize_assigned_secret(value: Column, key: Column) -> Column:
    """Pseudonymize the secret in an assignment, preserving the variable name."""
    secret = regexp_replace(value, f"^{_SECRET_ASSIGNMENT_PATTERN}", "")
    return concat(
        regexp_extract(value, _SECRET_ASSIGNMENT_PATTERN, 0),
        _permute_characters(secret, key, _HEX_PRESERVING_ALPHABETS),
    )


# If two types match at the same position, the one listed first takes precedence.
PII_TYPES = (
    PiiType(
        "email",
        r"[\p{L}\d_][\p{L}\d_.%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
        _pseudonymize_email,
        before=r"(?<![\p{L}\d_])",
        after="",
    ),
    PiiType(
        "access_key", _ACCESS_KEY_PREFIX + "[A-Z0-9]{16}", _pseudonymize_access_key
    ),
    PiiType(
        "secret",
        _SECRET_ASSIGNMENT_PATTERN + r"""[^\s"']{6,}+""",
        _pseudonymize_assigned_secret,
        after="",
    ),
    PiiType("iban", _iban_pattern(), _pseudonymize_iban),
    PiiType(
        "card",
        r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    PiiType("ip_address", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    PiiType("social_security_number", r"\d{3}-\d{2}-\d{4}", _pseudonymize_ssn),
    PiiType(
        "date",
        r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4}",
        _date,
        after=rf"(?:(?=T\d\d:)|{_RIGHT_BOUNDARY})",
    ),
    PiiType(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[.-])\d{4}|\+[1-9](?:[ ().-]{0,2}\d){7,14}",
        _pseudonymize_phone,
    ),
)


def pseudonymize(
    documents: DataFrame, key: str, pii_types: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Pseudonymize PII throughout ``text``, and add ``n_pseudonyms`` and ``pii_kinds`` (in order of occurrence).

    Card numbers and IBANs must have valid check digits, IP addresses and SSNs must be in range, and dates must be
    valid and fall in the years 1900 to 2099. Candidates that fail validation are left unchanged, as is all other
    text. As with any random permutation, about one value per format maps to itself.

    Null text stays null and has no pseudonyms. Rows are processed independently, without a shuffle. A digest of
    ``key`` appears in the query plan and is enough to reverse the pseudonyms, so protect event logs like the key.
    """
    return with_struct_fields(
        documents, explode(array(pseudonymize_text(col("text"), key, pii_types)))
    )


def pseudonymize_text(
    text: Column, key: str, pii_types: Sequence[PiiType] = PII_TYPES
) -> Column:
    """Column-level :func:`pseudonymize`. Return a struct of ``text``, ``n_pseudonyms`` and ``pii_kinds``."""
    if not key or not pii_types:
        raise ConfigurationError("pseudonyms need a key and at least one kind of data")
    pattern = _build_combined_pattern(pii_types)
    may_contain_pii = (
        text.rlike(_PREFILTER_PATTERN) | text.contains(_ACCESS_KEY_PREFIX)
        if set(pii_types) <= set(PII_TYPES)
        else lit(True)
    )
    candidates = coalesce(
        when(may_contain_pii, regexp_extract_all(text, lit(pattern), 0)), array()
    )

    def build_result(matches: Column) -> Column:
        type_names = array_compact(matches["kind"])
        rewritten = when(
            size(type_names) > 0,
            _replace_matches(text, pattern, matches["replacement"]),
        ).otherwise(text)
        count = size(type_names).cast("bigint")
        return struct(
            rewritten.alias("text"),
            count.alias("n_pseudonyms"),
            type_names.alias("pii_kinds"),
        )

    return let(
        transform(candidates, lambda value: _resolve_match(value, key, pii_types)),
        build_result,
    )


def _build_combined_pattern(pii_types: Sequence[PiiType]) -> str:
    """Build one regex for all PII types. No match starts inside an ASCII word, so most positions fail fast."""
    return (
        "(?<![A-Za-z0-9])(?:"
        + "|".join(
            f"{pii_type.before}(?:{pii_type.pattern}){pii_type.after}"
            for pii_type in pii_types
        )
        + ")"
    )


def _resolve_match(value: Column, key: str, pii_types: Sequence[PiiType]) -> Column:
    """Return a candidate's ``kind`` and ``replacement``, or null and the original value if validation fails."""

    def try_replace(pii_type: PiiType) -> Column:
        derived_key = lit(hashlib.sha256(f"{pii_type.name}:{key}".encode()).hexdigest())
        result = struct(
            lit(pii_type.name).alias("kind"),
            pii_type.replace(value, derived_key).alias("replacement"),
        )
        return when(value.rlike(rf"\A(?:{pii_type.pattern})\z"), result)

    fallback = struct(
        lit(None).cast("string").alias("kind"), value.alias("replacement")
    )
    matched = coalesce(*map(try_replace, pii_types))
    return let(
        matched,
        lambda result: when(result["replacement"].isNotNull(), result).otherwise(
            fallback
        ),
    )
