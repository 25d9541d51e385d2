"""Audit the data loss that the heuristic rules would cause, to catch incorrect inferences before a sync."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    flatten,
    is_variant_null,
    isnotnull,
    isnull,
    when,
)

from feedloom.bounded import broadcast_if_small
from feedloom.functions import json_values as J
from feedloom.functions.dates import is_day_month_ambiguous, parse_timestamp
from feedloom.functions.names import key_candidates
from feedloom.operators.cells import explode_cells
from feedloom.operators.records import key_as_string, with_key_name
from feedloom.rules import DEFAULT_RULES, Rules
from feedloom.workspace import stage


def key_candidate_audit(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Report the effect of deduplicating each entity on each of its candidate key columns.

    ``n_conflicts`` counts the key values shared by differing records, and ``n_lost`` the distinct records that
    would be dropped. Null keys form one group.
    """
    record = col("record")
    present = array_intersect(
        key_candidates(rules.first_keys, col("entity")),
        J.non_object_member_names(record),
    )
    candidates = records.groupBy("entity").agg(
        array_distinct(flatten(collect_set(present))).alias("names")
    )
    keyed = (
        records.withColumn("fingerprint", J.fingerprint(record))
        .join(broadcast_if_small(candidates.filter("size(names) > 0")), "entity")
        .select("entity", "record", "fingerprint", explode("names").alias("candidate"))
    )
    versions = keyed.groupBy(
        "entity",
        "candidate",
        key_as_string(col("candidate")).alias("key"),
        "fingerprint",
    ).count()
    groups = versions.groupBy("entity", "candidate", "key").agg(
        F.sum("count").alias("size"), count("*").alias("n_versions")
    )
    return groups.groupBy("entity", "candidate").agg(
        F.sum("size").alias("n_records"),
        expr("sum(if(key IS NULL, size, 0)) AS n_null"),
        count("*").alias("n_groups"),
        F.max("size").alias("max_group"),
        expr("count_if(n_versions > 1) AS n_conflicts"),
        expr("sum(n_versions - 1) AS n_lost"),
    )


def _has_date_marker(rules: Rules) -> Column:
    name = col("column_name")
    if rules.date_columns is not None:
        return name.isin(*rules.date_columns)
    return name.rlike(rf"(?iu)\Q{rules.date_marker}\E")


def date_parse_audit(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Report, per entity, how the date rule affects each column that has a date-like name or contains dates.

    A converted column is ``clean``, ``lossy`` or ``wiped``; any other is ``missed`` if it contains dates
    and ``ignored`` otherwise. ``n_ambiguous`` counts the dates that could also be parsed as month-first.
    """
    value = col("value")
    text = col("text")
    parsed = col("parsed")
    cells = explode_cells(records, "entity").filter(isnotnull("column_name"))
    parsed_cells = cells.withColumn("text", J.typed(value, "string")).withColumn(
        "parsed", parse_timestamp(text)
    )
    counts = parsed_cells.groupBy("entity", "column_name").agg(
        count(text).alias("n_strings"),
        (count_if(J.is_not_null(value)) - count(text)).alias("n_other"),
        count(parsed).alias("n_dates"),
        count_if(is_day_month_ambiguous(text, parsed)).alias("n_ambiguous"),
    )
    has_dates = col("n_dates") > 0
    is_converted = _has_date_marker(rules) & expr("n_strings > 0 AND n_other = 0")
    verdict = (
        when(~is_converted, when(has_dates, "missed").otherwise("ignored"))
        .when(expr("n_dates = n_strings"), "clean")
        .when(has_dates, "lossy")
        .otherwise("wiped")
    )
    return counts.filter(_has_date_marker(rules) | has_dates).withColumn(
        "verdict", verdict
    )


def converted_dates(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return ``raw_value`` and ``parsed`` for every cell that the date rule converts.

    A column is converted if it has a date-like name and all its non-null values are strings.
    """
    cells = explode_cells(records, "seq", "entity").filter(
        _has_date_marker(rules) & J.is_not_null(col("value"))
    )
    raw_dates = cells.select(
        "seq",
        "column_name",
        "entity",
        J.typed(col("value"), "string").alias("raw_value"),
    )
    # Materializing this small subset is much cheaper than recomputing it.
    raw_dates = stage(raw_dates, "date-cells")
    non_string_columns = (
        raw_dates.filter(isnull("raw_value")).select("entity", "column_name").distinct()
    )
    convertible = raw_dates.join(
        broadcast_if_small(non_string_columns), ["entity", "column_name"], "left_anti"
    )
    return convertible.select(
        *raw_dates.columns, parse_timestamp("raw_value").alias("parsed")
    )


def unnest_loss_audit(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the values that unnesting would keep, drop or fail to link, per entity and array column.

    ``n_unlinked`` counts child rows whose parent key is null, and ``n_ambiguous`` those whose parent key
    is not unique.
    """
    value = col("value")
    keyed = with_key_name(records, "link_key", rules).withColumn(
        "key", key_as_string(col("key_name"), rules)
    )
    cells = explode_cells(
        keyed, "entity", isnotnull("key_name").alias("has_key"), "key"
    )
    elements = J.elements(value)
    cell_stats = cells.withColumns(
        {
            "is_array": J.is_array(value),
            "n_elements": array_size(elements),
            "n_children": J.count_objects(value),
            "n_nulls": array_size(F.filter(elements, is_variant_null)),
        }
    )
    # Only arrays and record marker rows (opens_record) need their key; all other rows aggregate per column.
    grouping_key = expr("if(is_array OR opens_record, key, NULL) AS key")
    totals = cell_stats.groupBy("entity", "has_key", grouping_key, "column_name").agg(
        count_if("opens_record").alias("n_records"),
        count_if("is_array").alias("n_arrays"),
        count_if(J.is_not_null(value)).alias("n_filled"),
        *(F.sum(name).alias(name) for name in ("n_elements", "n_children", "n_nulls")),
    )
    flagged_totals = totals.selectExpr(
        "*", "sum(n_records) OVER (PARTITION BY entity, key) > 1 AS key_is_shared"
    )
    losses = flagged_totals.groupBy("entity", "column_name").agg(
        expr("sum(n_arrays) AS n_arrays"),
        expr("sum(n_children) AS n_children"),
        expr("sum(n_elements - n_children - n_nulls) AS n_lost_elements"),
        expr("sum(n_nulls) AS n_null_elements"),
        expr("sum(n_filled - n_arrays) AS n_lost_cells"),
        expr("sum(if(has_key AND key IS NULL, n_children, 0)) AS n_unlinked"),
        expr(
            "sum(if(key IS NOT NULL AND key_is_shared, n_children, 0)) AS n_ambiguous"
        ),
    )
    return losses.filter("n_arrays > 0").drop("n_arrays")
