"""Score records for anomalies within their entity before they change a stored schema.

The model is fitted per entity and column and measures surprisal in bits:

* Each cell has a **pattern** (the ``form`` column): its JSON type, whether a string is a date, numeric, empty
  or padded, a number's order of magnitude and an array's length bucket. Null or missing is also a pattern.
  A pattern scores ``log2(mode_count / pattern_count)``, where the mode is the column's most frequent pattern.
* In a low-cardinality string column, such as a state, the value itself is the pattern.

A record's score is the sum over its columns, so a record with no anomalies scores 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    floor,
    format_string,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    left,
    length,
    lit,
    log10,
    log2,
    shiftrightunsigned,
    sort_array,
    struct,
    trim,
    try_divide,
    when,
    xxhash64,
)

from feedloom.bounded import broadcast_if_small
from feedloom.functions import json_values as J
from feedloom.functions.dates import parse_timestamp
from feedloom.operators.cells import explode_cells
from feedloom.operators.ordinals import with_ordinal_per_entity
from feedloom.operators.records import ARRIVAL_ORDER_COLUMNS, entity_total
from feedloom.workspace import stage

# Thresholds for a categorical string column: default maximum cardinality and minimum average count per value.
MAX_CODES = 16
MIN_USES_PER_CODE = 10
# A pattern adds to the score only if the most frequent one is at least 2 ** MIN_BITS times as common.
MIN_BITS = 3.0

_COLUMN_KEYS = ["entity", "column_name"]
_MAX_PREVIEW_CHARS = 40


def _value_pattern(value: Column, kind: Column, text: Column) -> Column:
    number = J.get_path(value, (), "double")
    size = F.size(J.get_path(value, (), "array<struct<>>"))
    prefix = when(number < 0, "number around -1e").otherwise("number around 1e")
    magnitude = concat(prefix, floor(log10(F.abs(number) + 1)))
    length_bucket = concat(
        lit("array of under "), F.pow(4, floor(log2(size) / 2) + 1).cast("bigint")
    )
    text_pattern = (
        when(text == "", "empty text")
        .when(trim(text) != text, "padded text")
        .when(isnotnull(parse_timestamp(text)), "date text")
        .when(text.rlike(r"\A-?\d+(\.\d+)?\z"), "number as text")
        .otherwise("text")
    )
    return (
        when(kind == "string", text_pattern)
        .when(kind == "number", magnitude)
        .when(kind == "array", when(size == 0, "empty array").otherwise(length_bucket))
        .otherwise(kind)
    )


def _format_code(text: Column) -> Column:
    """Quote a string. Long strings are truncated and disambiguated with a hash of the full value."""
    truncated = format_string(
        "%s... %x", left(text, lit(_MAX_PREVIEW_CHARS)), xxhash64(text)
    )
    return concat(
        lit('"'),
        when(length(text) > _MAX_PREVIEW_CHARS, truncated).otherwise(text),
        lit('"'),
    )


def _extract_cell_patterns(records: DataFrame, max_categories: int) -> DataFrame:
    """Return one row per cell with its pattern in ``form``, which is null for a null cell."""
    value = col("value")
    kind = col("kind")
    text = col("text")
    cells = explode_cells(records, "entity", *ARRIVAL_ORDER_COLUMNS).withColumn(
        "kind", J.json_kind(value)
    )
    cells = cells.withColumn(
        "text", when(kind == "string", J.get_path(value, (), "string"))
    )
    pattern_cols = _value_pattern(value, kind, text).alias("form"), _format_code(
        text
    ).alias("code")
    cells = stage(
        cells.select(
            *_COLUMN_KEYS, *ARRIVAL_ORDER_COLUMNS, "opens_record", *pattern_cols
        ),
        "cell-forms",
    )

    n_distinct = hll_sketch_estimate(hll_sketch_agg("code", 8))
    is_enum = (n_distinct <= max_categories) & (
        F.count("*") >= n_distinct * MIN_USES_PER_CODE
    )
    enums = (
        cells.filter(isnotnull("code"))
        .groupBy(*_COLUMN_KEYS)
        .agg(is_enum.alias("is_coded"))
        .filter("is_coded")
    )
    pattern = coalesce(when(col("is_coded"), col("code")), col("form"))
    return (
        cells.join(broadcast_if_small(enums), _COLUMN_KEYS, "left")
        .withColumn("form", pattern)
        .drop("code", "is_coded")
    )


def _fit_pattern_model(cells: DataFrame) -> DataFrame:
    """Compute the surprisal (``bits``) per entity, column and pattern, along with the column's ``missing_bits``."""
    pattern_counts = cells.groupBy(*_COLUMN_KEYS, "form").agg(
        F.count("form").alias("n_cells"),
        entity_total(count_if("opens_record")).alias("n_records"),
    )
    column_window = Window.partitionBy(*_COLUMN_KEYS)
    n_missing = col("n_records") - F.sum("n_cells").over(column_window)
    mode_count = greatest(F.max("n_cells").over(column_window), n_missing)

    def to_bits(count: Column) -> Column:
        surprisal = log2(try_divide(mode_count, count))
        return when(surprisal >= MIN_BITS, F.round(surprisal, 3))

    return pattern_counts.filter(isnotnull("form")).select(
        *_COLUMN_KEYS,
        "form",
        to_bits(col("n_cells")).alias("bits"),
        to_bits(n_missing).alias("missing_bits"),
    )


def anomaly_scores(records: DataFrame, max_categories: int = MAX_CODES) -> DataFrame:
    """Return each record's anomaly ``score``, its ``reasons`` and its ``review_rank`` within the entity.

    Rank 1 is the most anomalous record, and the highest-scoring reason comes first. String columns with at most
    ``max_categories`` distinct values, of any length, are scored on rare values; other columns only on rare patterns.
    """
    cells = _extract_cell_patterns(records, max_categories)
    model = stage(_fit_pattern_model(cells), "form-costs")

    def build_finding(bits_col: str, pattern: Column) -> Column:
        return struct(
            col(bits_col).alias("bits"),
            concat_ws(": ", "column_name", pattern).alias("reason"),
        )

    # Start with a finding for every rarely missing column, then remove those for columns the record has.
    missing_finding = when(
        isnotnull("missing_bits"), build_finding("missing_bits", lit("null or missing"))
    )
    expected = model.groupBy("entity").agg(
        collect_set(missing_finding).alias("expected")
    )
    by_record = (
        cells.join(broadcast_if_small(model), [*_COLUMN_KEYS, "form"], "left")
        .groupBy("entity", *ARRIVAL_ORDER_COLUMNS)
        .agg(
            collect_list(
                when(isnotnull("bits"), build_finding("bits", col("form")))
            ).alias("odd"),
            collect_list(missing_finding).alias("present"),
        )
        .join(broadcast_if_small(expected), "entity", "left")
    )
    missing = coalesce(array_except("expected", "present"), array())
    findings = sort_array(concat("odd", missing), asc=False)
    score = F.round(
        aggregate(findings["bits"], lit(0.0), lambda acc, bits: acc + bits), 3
    )
    scored = by_record.select(
        "entity",
        *ARRIVAL_ORDER_COLUMNS,
        score.alias("score"),
        findings["reason"].alias("reasons"),
    )
    scored = stage(scored, "scores")

    # Most records tie at 0. A deterministic salt below the score's precision spreads them across tasks.
    salt = shiftrightunsigned(xxhash64(*ARRIVAL_ORDER_COLUMNS), 44) / 2**31
    ranked = with_ordinal_per_entity(
        scored.withColumn("_place", salt - col("score")),
        "review_rank",
        ["_place", *ARRIVAL_ORDER_COLUMNS],
    )
    return ranked.withColumn("review_rank", col("review_rank") + 1).drop("_place")
