"""Pseudonymization tests. All personal data and secrets are synthetic."""

from __future__ import annotations

import re
import unicodedata
from datetime import date, datetime, timedelta

from pyspark.sql.functions import expr, lit

from feedloom.llm import queries
from feedloom.llm.feistel import permute_symbols
from feedloom.llm.pseudonyms import pseudonymize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    stored,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_rows

KEY = "a key made up for the tests"
VALID_IDENTIFIERS = {
    "4111111111111111": "card",
    "5555 5555 5555 4444": "card",
    "3782-822463-10005": "card",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "NO93 8601 1117 947": "iban",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.177": "ip_address",
    "078-05-1120": "social_security_number",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "Jo.Doe+7@mail3.example.com": "email",
    "AKIA" + "MADEUP0123456789": "access_key",
    "password=0123abcd89ef": "secret",
    'token = "0123456789abcdef"': "secret",
}
INVALID_IDENTIFIERS = [
    "4111111111111112",
    "x4111111111111111",
    "0.4111111111111111",
    "DE88370400440532013000",
    "GB82 WEST 1234 5698 7654 33",
    "256.1.1.1",
    "1.2.3.4.5",
    "01.2.3.4",
    "666-05-1120",
    "123-00-1120",
    "1985-02-29",
    "31.04.2020",
    "1850-01-01",
    "Version 2.0. Price: 1,299.50 in 2024",
    "someone@localhost",
    "the token: something",
]


def pseudonymize_texts(spark, texts, key=KEY):
    texts_by_id = collect_by_id(pseudonymize(make_documents(spark, texts), key), "text")
    return [texts_by_id[doc_id] for doc_id in range(len(texts))]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def passes_luhn(text):
    digits = [int(digit) for digit in reversed(re.findall(r"\d", text))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def test_feistel_network_permutes_entire_mixed_radix_domain(spark):
    symbols = expr("array(id % 3, id div 3 % 10, 0, id div 30)")
    pairs = collect_rows(
        spark.range(210).select(
            symbols, permute_symbols(symbols, lit([3, 10, 1, 7]), lit(KEY))
        )
    )
    assert sorted(before for before, _ in pairs) == sorted(after for _, after in pairs)
    assert sum(before == after for before, after in pairs) < 8


def test_replaces_valid_identifiers_preserving_format_and_validity(spark):
    texts = [
        f"See {value}, then stop." if kind != "secret" else value
        for value, kind in VALID_IDENTIFIERS.items()
    ]
    pseudonymized_df = pseudonymize(make_documents(spark, texts), KEY)
    first_pass = collect_by_id(pseudonymized_df, "text", "pii_kinds")
    second_pass = collect_by_id(
        pseudonymize(
            make_documents(spark, [first_pass[n][0] for n in range(len(texts))]), KEY
        ),
        "pii_kinds",
    )
    for doc_id, (value, kind) in enumerate(VALID_IDENTIFIERS.items()):
        text, kinds = first_pass[doc_id]
        assert value not in text and shape(text) == shape(texts[doc_id]), text
        assert kinds == second_pass[doc_id] == [kind] and (
            kind != "card" or passes_luhn(text)
        )


def test_invalid_identifiers_and_edge_case_texts_are_unchanged(spark):
    texts = [*INVALID_IDENTIFIERS, *EDGE_CASE_TEXTS, "1" * 50_000, "a." * 20_000 + "@"]
    result = collect_by_id(
        pseudonymize(with_conflicting_columns(make_documents(spark, texts)), KEY),
        "text",
        "n_pseudonyms",
        "label",
    )
    assert result == {doc_id: (text, 0, "clash") for doc_id, text in enumerate(texts)}
    assert pseudonymize(make_documents(spark, []), KEY).collect() == []


def test_pseudonyms_are_consistent_per_key_across_formats_and_positions(spark):
    card = "4111111111111111"
    phone = "+1 (202) 555-0143"
    padding = prose(0, 100_000)
    texts = [
        card,
        "4111-1111-1111-1111",
        phone,
        "202-555-0143",
        f"{padding} {phone} {card} 4111111111111112",
    ]
    new_card, hyphenated_card, new_phone, national_phone, long_text = (
        pseudonymize_texts(spark, texts)
    )
    assert hyphenated_card.replace("-", "") == new_card and re.sub(
        r"\D", "", new_phone
    ) == "1" + national_phone.replace("-", "")
    assert long_text == f"{padding} {new_phone} {new_card} 4111111111111112"
    assert pseudonymize_texts(spark, [card], key="another made-up key") != [new_card]


def test_iban_has_same_pseudonym_with_and_without_spaces(spark):
    compact, spaced = pseudonymize_texts(
        spark, ["BE68539007547034", "BE68 5390 0754 7034 ONLY"]
    )
    assert (
        spaced.replace(" ", "") == f"{compact}ONLY"
        and compact.startswith("BE")
        and "539007547034" not in compact
    )
    assert (
        int("".join(str(int(symbol, 36)) for symbol in compact[4:] + compact[:4])) % 97
        == 1
    )


def test_unicode_email_pseudonyms_preserve_character_categories_and_uniqueness(spark):
    addresses = [
        "Иван.Петров@пример",
        "δοκιμή@παράδειγμα",
        "山田太郎@例え",
        "éèêëàâ@çüöä",
        "𐐨𐐩𐐪𐐫@𐐀𐐁𐐂",
    ]
    for address, pseudonym in zip(
        addresses,
        pseudonymize_texts(spark, [f"{address}.test" for address in addresses]),
        strict=True,
    ):
        assert list(map(unicodedata.category, pseudonym)) == list(
            map(unicodedata.category, f"{address}.test")
        )
        assert not any(part in pseudonym for part in re.split("[.@]", address))
    similar_addresses = [
        f"{chr(code_point)}@я.test" for code_point in range(ord("а"), ord("я") + 1)
    ]
    assert len(set(pseudonymize_texts(spark, similar_addresses))) == len(
        similar_addresses
    )


def test_dates_map_one_to_one_to_valid_dates_across_formats(spark):
    days = [
        date(1900, 1, 1) + timedelta(offset)
        for offset in (*range(0, 73_049, 97), 73_048)
    ]
    texts = [
        f"{day} {day.day}.{day.month}.{day.year} {day:%m/%d/%Y} {day}T08:00"
        for day in days
    ]
    formats = ("%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%Y-%m-%dT08:00")
    mapped_dates = [
        set(map(datetime.strptime, text.split(), formats))
        for text in pseudonymize_texts(spark, texts)
    ]
    assert all(len(dates) == 1 for dates in mapped_dates) and len(
        set.union(*mapped_dates)
    ) == len(days)


def test_query_pseudonymizes_sample_data_without_python_udfs_or_shuffles(
    spark, corpus_dir
):
    result = queries.pseudonymized_texts(spark, corpus_dir)
    assert not re.search("Python|Exchange", get_executed_plan(result))
    results_by_id = collect_by_id(result, "text", "n_pseudonyms")
    total_pseudonyms = 0
    pattern = r"\b\d{16}\b|[\w.]+@[\w.]+|\+1 \(\d+\) \d+-\d+|(?:\d+\.){3}\d+|AKIA\w{16}|(?i:password=|token = .)\w+"
    for doc_id, text in stored(corpus_dir, "documents", "text").items():
        pii_values = [
            value
            for value in re.findall(pattern, text)
            if not value.isdigit() or passes_luhn(value)
        ]
        new_text, n_pseudonyms = results_by_id[doc_id]
        assert n_pseudonyms == len(pii_values) and not any(
            value in new_text for value in pii_values
        )
        assert re.sub(pattern, "", new_text) == re.sub(pattern, "", text)
        total_pseudonyms += n_pseudonyms
    assert total_pseudonyms > 50
