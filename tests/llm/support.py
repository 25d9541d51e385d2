"""Synthetic documents and helpers for testing the corpus operators."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from feedloom.bounded import create_small_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Null, empty and blank texts, unusual whitespace and characters, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "no break space\x85here\x1cnow",
    "\x00 nul \x00\x00 ﻿ �",
    "́accent é İstanbul ǅ 😀 𐀀 漢字かな",
    "same line\nsame line\r\nsame line\n\n \nsame line",
    "a a a a b a a",
    "x" * 70_000,
]

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = """
    KEPT score label size rule row turn count n_words ids shard slot copies target weight lot spans vector number
    _fields _place _part _start _position _plan component_id signature votes threshold n_pseudonyms
""".split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()
_FUNCTION_WORDS = "the of and to in is that it for with".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng, n):
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n)]


def prose(seed, n_words=120):
    """Generate sentences of synthetic words and English function words, up to three sentences per line."""
    rng = random.Random(seed)
    words = [
        rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else word
        for word in generate_words(rng, n_words)
    ]
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def make_documents(spark, texts, langs=None, sources=None):
    """Create a DataFrame from the given texts, with sequential ``doc_id`` values starting at 0."""
    langs = langs or ["en"] * len(texts)
    sources = sources or ["web"] * len(texts)
    return create_small_df(
        spark,
        zip(range(len(texts)), texts, langs, sources, strict=True),
        DOCUMENT_SCHEMA,
    ).coalesce(3)


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def collect_by_id(df, *columns):
    """Map each ``doc_id`` to its column value, or to a tuple of values if several columns are given."""
    rows = df.select("doc_id", *columns).toArrow().to_pylist()
    row_values = ([row[name] for name in columns] for row in rows)
    return {
        row["doc_id"]: tuple(values) if len(values) > 1 else values[0]
        for row, values in zip(rows, row_values, strict=True)
    }


def stored(data_dir, table, column_name):
    """Read one column of a sample table into a dict keyed by ``doc_id``."""
    arrow_table = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=["doc_id", column_name]
    )
    return dict(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )
