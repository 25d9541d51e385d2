"""Cleaning operators for schemaless records. Each applies per-entity logic to all entities in a single plan."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    create_map,
    expr,
    flatten,
    format_string,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    min_by,
    raise_error,
    size,
    sort_array,
    struct,
    to_variant_object,
    try_element_at,
    unhex,
    when,
)

from feedloom.bounded import broadcast_if_small, create_small_df
from feedloom.functions import json_values as J
from feedloom.functions.control import let, with_column_evaluated_once
from feedloom.functions.names import key_candidates
from feedloom.operators.cells import cell_array, explode_cells
from feedloom.operators.dedup import keep_first, keep_last
from feedloom.rules import DEFAULT_RULES, Rules
from feedloom.workspace import stage

log = logging.getLogger(__name__)

ARRIVAL_ORDER_COLUMNS = ("seq", "position")

_MAX_LOGGED_COLUMNS = 1_000


def parse_payloads(log_df: DataFrame) -> DataFrame:
    """Parse each row's JSON ``payload`` into ``record``, which is null unless the payload is an object."""
    return _with_record(log_df, J.parse_object(col("payload")))


def parse_log_records(log_df: DataFrame) -> DataFrame:
    """Parse a log into records, keeping only rows whose payload is a valid JSON object.

    An object that exceeds Spark's limits raises an error with its ``seq``, since skipping it would lose data.
    """
    return _with_record(log_df, _parse_record_or_raise()).filter(isnotnull("record"))


def log_arrival_order() -> Column:
    """Return a single numeric sort key for a log, which has one record per row. A null ``seq`` sorts first."""
    return coalesce("seq", lit(-(2**63)))


def _with_record(log_df: DataFrame, record: Column) -> DataFrame:
    return with_column_evaluated_once(log_df, "record", record).withColumn(
        "position", lit(0)
    )


@cache
def _parse_record_or_raise() -> Column:
    payload = col("payload")
    error_msg = format_string(
        "the record with seq %s has over 128 MiB or is nested 1,000 levels deep", "seq"
    )
    return coalesce(
        J.parse_object(payload),
        when(J.is_oversized_object(payload), raise_error(error_msg)),
    )


def field(name: str, json_type: str) -> Column:
    """Return a top-level field of the record, or null if it is not of the given JSON type."""
    return J.typed(J.member(col("record"), name), json_type)


def is_active(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether the record's top-level state exactly matches an active state. Never null."""
    if rules.state_column is None:
        return lit(False)
    return coalesce(
        field(rules.state_column, "string").isin(*rules.active_states), lit(False)
    )


def null_if_type_mismatch(value: Column, column_name: Column, rules: Rules) -> Column:
    """Return ``value``, or null if the column is declared with a different type."""
    if not rules.declared:
        return value
    type_map = create_map(*(lit(item) for pair in rules.declared for item in pair))
    declared_type = try_element_at(type_map, column_name)
    return when(isnull(declared_type) | J.has_type(value, declared_type), value)


def key_as_string(key_name: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return a top-level field as a string grouping key. Objects are not column values, so they yield null."""
    return let(
        J.member(col("record"), key_name),
        lambda value: when(
            ~J.is_object(value),
            J.equality_key(null_if_type_mismatch(value, key_name, rules)),
        ),
    )


def first_matching_key(candidates: Sequence[str], field_names: Column) -> Column:
    """Return the first key candidate for the row's entity that appears in ``field_names``, or null."""
    return get(
        array_intersect(key_candidates(candidates, col("entity")), field_names), 0
    )


def detect_keys(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each entity's ``n_records``, keep-first and keep-last deduplication keys, and join key.

    ``first_key`` is detected from the fields of the entity's first record; ``last_key`` and
    ``link_key`` from the columns of all its records.
    """
    record = col("record")
    candidates = key_candidates(
        dict.fromkeys(rules.root_last_keys + rules.link_keys_at(0)), col("entity")
    )
    record_keys = records.select(
        "entity",
        struct(*ARRIVAL_ORDER_COLUMNS).alias("arrival"),
        first_matching_key(rules.first_keys, J.member_names(record)).alias("first_key"),
        array_intersect(candidates, J.non_object_member_names(record)).alias(
            "key_columns"
        ),
    )
    key_columns = flatten(collect_set("key_columns"))
    return record_keys.groupBy("entity").agg(
        F.count("*").alias("n_records"),
        (lit(rules.key) if rules.key else min_by("first_key", "arrival")).alias(
            "first_key"
        ),
        first_matching_key(rules.root_last_keys, key_columns).alias("last_key"),
        first_matching_key(rules.link_keys_at(0), key_columns).alias("link_key"),
    )


def with_key_name(
    records: DataFrame, key_kind: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the ``key_kind`` column from :func:`detect_keys` to every record as ``key_name``."""
    entity_keys = detect_keys(records, rules).select(
        "entity", col(key_kind).alias("key_name")
    )
    return records.join(broadcast_if_small(entity_keys), "entity")


def with_known_key_name(
    records: DataFrame, entity_keys: Mapping[str, str | None]
) -> DataFrame:
    """Filter to the entities in ``entity_keys`` and add each entity's key as ``key_name``."""
    key_names = create_small_df(
        records.sparkSession, entity_keys.items(), "entity string, key_name string"
    )
    return records.join(broadcast(key_names), "entity")


def dedup_first(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate each entity, keeping the first record per key. Adds ``key_name`` and ``n_copies``.

    Null and missing keys form one group. An entity without a key is deduplicated on the whole record.
    """
    return keep_first_per_key(with_key_name(records, "first_key", rules), rules)


def keep_first_per_key(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate like :func:`dedup_first`, using the existing ``key_name`` column."""
    record, name = col("record"), col("key_name")
    field_key = J.equality_key(
        let(
            J.member(record, name),
            lambda value: null_if_type_mismatch(value, name, rules),
        )
    )
    key = when(isnull(name), J.fingerprint(record)).otherwise(field_key)
    deduped = keep_first(
        records.withColumn("_key", key),
        ["entity", "_key"],
        ARRIVAL_ORDER_COLUMNS,
        n_copies=F.count("*"),
    )
    return deduped.drop("_key")


def dedup_records(records: DataFrame, order: Column | None = None) -> DataFrame:
    """Drop exact duplicates per entity, keeping the first. Adds each group's ``n_copies`` and ``last_seq``.

    ``order`` is the sort key and defaults to ``seq`` and ``position``. It is shuffled once per retained
    column, so pass the more compact :func:`log_arrival_order` for log records.
    """
    # Digests compress poorly in a shuffle, so use raw bytes, which are half the size of the hex string.
    key = unhex(J.fingerprint(col("record")))
    keyed = records.withColumns(
        {
            "_key": key,
            "_arrival": struct(*ARRIVAL_ORDER_COLUMNS) if order is None else order,
        }
    )
    deduped = keep_first(
        keyed,
        ["entity", "_key"],
        ["_arrival"],
        n_copies=F.count("*"),
        last_seq=F.max("seq"),
    )
    return deduped.drop("_key", "_arrival")


def dedup_last(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate each entity, keeping the latest record per key. Adds ``key_name`` and ``n_replaced``.

    Null keys form one group. An entity without a key keeps all its records.
    """
    return keep_last_per_key(with_key_name(records, "last_key", rules), rules)


def keep_last_per_key(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate like :func:`dedup_last`, using the existing ``key_name`` column."""
    name = col("key_name")
    key = when(isnull(name), concat_ws("/", *ARRIVAL_ORDER_COLUMNS)).otherwise(
        key_as_string(name, rules)
    )
    deduped = keep_last(
        records.withColumn("_key", key),
        ["entity", "_key"],
        ARRIVAL_ORDER_COLUMNS,
        n_replaced=F.count("*") - 1,
    )
    return deduped.drop("_key")


def filter_active(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep only active records, leaving entities that have none unfiltered. Adds ``filter_on``."""
    active = is_active(rules)
    filter_flags = records.groupBy("entity").agg(bool_or(active).alias("filter_on"))
    return records.join(broadcast_if_small(filter_flags), "entity").filter(
        ~col("filter_on") | active
    )


def entity_total(count: Column) -> Column:
    """Sum ``count`` over all of an entity's columns, for use in an aggregation by entity and column."""
    return F.sum(count).over(Window.partitionBy("entity"))


def null_profile(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute ``n_records``, ``n_null``, ``null_ratio`` and a ``sparse`` flag per entity and column."""
    counts = (
        explode_cells(records, "entity")
        .groupBy("entity", "column_name")
        .agg(
            count_if(J.is_not_null(col("value"))).alias("n_filled"),
            entity_total(count_if("opens_record")).alias("n_records"),
        )
    )
    n_records = col("n_records")
    n_null = expr("n_records - n_filled")
    return counts.filter(isnotnull("column_name")).select(
        "entity",
        "column_name",
        "n_records",
        n_null.alias("n_null"),
        (n_null / n_records).alias("null_ratio"),
        rules.is_sparse(n_null, n_records).alias("sparse"),
    )


def project_record_columns(
    records: DataFrame, selected_columns: DataFrame
) -> DataFrame:
    """Flatten records, keeping non-null values of the ``(entity, column_name)`` pairs in ``selected_columns``.

    ``kept_columns`` and ``lost_columns`` list the retained and dropped non-null columns in sorted order.
    """
    entity_columns = selected_columns.groupBy("entity").agg(
        collect_list("column_name").alias("_wanted")
    )
    non_null_cells = F.filter(cell_array(), lambda cell: J.is_not_null(cell["value"]))
    df = with_column_evaluated_once(records, "_cells", non_null_cells).join(
        broadcast_if_small(entity_columns), "entity", "left"
    )
    names = col("_cells.key")
    selected_names = coalesce("_wanted", array())
    df = df.withColumns(
        {
            "kept_columns": sort_array(array_intersect(names, selected_names)),
            "lost_columns": sort_array(array_except(names, selected_names)),
        }
    )
    selected_cells = F.filter(
        "_cells", lambda cell: array_contains("kept_columns", cell["key"])
    )
    flat_record = to_variant_object(
        map_from_entries(let(selected_cells, _dedup_cells_by_name))
    )
    return df.withColumn("record", flat_record).drop("_cells", "_wanted")


def _dedup_cells_by_name(cells: Column) -> Column:
    """Keep the first cell per name. A dotted name can collide with a nested path, and maps reject duplicate keys."""
    names = cells["key"]
    deduped = F.filter(
        cells, lambda cell, index: array_position(names, cell["key"]) == index + 1
    )
    return when(size(array_distinct(names)) < size(cells), deduped).otherwise(cells)


def drop_sparse_columns(
    records: DataFrame, rules: Rules = DEFAULT_RULES, profile: DataFrame | None = None
) -> DataFrame:
    """Drop each entity's almost entirely null columns, however many, using :func:`project_record_columns`.

    Only the first 1,000 are logged. For a full report, persist the :func:`null_profile` and pass it as ``profile``.
    """
    profile = profile or stage(null_profile(records, rules), "null-profile")
    sparse_columns = profile.filter("sparse").select(
        "entity", "column_name", "null_ratio"
    )
    for entity, name, null_ratio in sparse_columns.orderBy(
        "entity", "column_name"
    ).take(_MAX_LOGGED_COLUMNS):
        log.info(
            "%s: dropped column %r, which is %.1f%% null",
            entity,
            name,
            100 * null_ratio,
        )
    return project_record_columns(records, profile.filter("NOT sparse"))
